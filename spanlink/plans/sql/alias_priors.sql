-- Prior of each entity given a trimmed alias surface.
WITH trimmed AS (
    SELECT regexp_replace(surface, '^[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+$', '', 'g') AS surface,
           entity, link_count
    FROM aliases
),
totals AS (
    SELECT surface, entity, CAST(sum(link_count) AS BIGINT) AS link_count
    FROM trimmed WHERE surface <> '' GROUP BY surface, entity HAVING sum(link_count) > 0
),
priors AS (
    SELECT surface, entity, link_count, link_count / sum(link_count) OVER (PARTITION BY surface) AS prior,
           CAST(row_number() OVER (PARTITION BY surface ORDER BY link_count DESC, entity) AS INTEGER) AS rank
    FROM totals
)
SELECT surface, entity, link_count, prior, rank FROM priors
