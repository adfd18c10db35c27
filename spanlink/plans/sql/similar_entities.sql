-- Ten nearest entities of each entity by cosine similarity of entity vectors.
WITH v AS (
    SELECT entity, CAST(vector AS DOUBLE[]) AS v FROM kb_entities WHERE vector IS NOT NULL
),
pairs AS (
    SELECT a.entity, b.entity AS neighbour,
           list_dot_product(a.v, b.v) / (sqrt(list_dot_product(a.v, a.v)) * sqrt(list_dot_product(b.v, b.v))) AS cosine
    FROM v a JOIN v b ON a.entity <> b.entity
)
SELECT entity, CAST(row_number() OVER (PARTITION BY entity ORDER BY cosine DESC, neighbour) AS INTEGER) AS rank,
       neighbour, cosine
FROM pairs
QUALIFY rank <= 10
