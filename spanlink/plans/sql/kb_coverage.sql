-- Knowledge-base use per entity type.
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
, with_alias AS (SELECT DISTINCT entity FROM totals),
linked AS (SELECT DISTINCT entity FROM entity_links)
SELECT k.entity_type, count(*) AS entities, count(a.entity) AS with_alias, count(l.entity) AS linked,
       count(l.entity) / count(*) AS share_linked
FROM kb_entities k LEFT JOIN with_alias a ON k.entity = a.entity LEFT JOIN linked l ON k.entity = l.entity
GROUP BY k.entity_type
