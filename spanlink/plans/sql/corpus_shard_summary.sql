-- Per-shard line, document, character, time and byte figures.
WITH ok_lines AS (
    SELECT shard, byte_offset, line, ingested_at, json_extract_string(line, '$.docid') AS docid
    FROM corpus_lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.docid') = 'VARCHAR'
),
docs AS (
    SELECT docid,
           CASE WHEN json_type(line, '$.title') = 'VARCHAR' THEN json_extract_string(line, '$.title') END AS title,
           CASE WHEN json_type(line, '$.headings') = 'VARCHAR' THEN json_extract_string(line, '$.headings') END AS headings,
           CASE WHEN json_type(line, '$.body') = 'VARCHAR' THEN json_extract_string(line, '$.body') END AS body,
           shard, byte_offset, ingested_at
    FROM ok_lines
    QUALIFY row_number() OVER (PARTITION BY docid ORDER BY shard DESC, byte_offset DESC) = 1
)
, per_line AS (
    SELECT c.shard, c.line, c.ingested_at, o.docid IS NOT NULL AS is_doc,
           CASE WHEN json_type(o.line, '$.body') = 'VARCHAR' THEN length(json_extract_string(o.line, '$.body')) END AS body_len
    FROM corpus_lines c LEFT JOIN ok_lines o ON c.shard = o.shard AND c.byte_offset = o.byte_offset
)
SELECT shard, count(*) AS lines, count(*) FILTER (WHERE is_doc) AS documents,
       count(*) FILTER (WHERE NOT is_doc) AS malformed, CAST(coalesce(sum(body_len), 0) AS BIGINT) AS body_chars,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes
FROM per_line GROUP BY shard
