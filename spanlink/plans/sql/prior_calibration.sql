-- Linker choices per alias surface next to the alias priors.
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
),
fields AS (
    SELECT docid AS identifier, f.field, f.field_text
    FROM docs, unnest([{'field': 0::BIGINT, 'field_text': title}, {'field': 1::BIGINT, 'field_text': headings},
                       {'field': 2::BIGINT, 'field_text': body}]) AS u(f)
    WHERE f.field_text IS NOT NULL
)
, trimmed AS (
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
),
spans AS (SELECT DISTINCT doc_id, field, start_pos, end_pos, entity FROM entity_links),
sliced AS (
    SELECT replace(replace(replace(substring(f.field_text, s.start_pos + 1, s.end_pos - s.start_pos),
                   chr(8204), ''), chr(65039), ''), chr(65279), '') AS surface, s.entity
    FROM spans s JOIN fields f ON s.doc_id = f.identifier AND s.field = f.field
    WHERE 0 <= s.start_pos AND s.start_pos < s.end_pos AND s.end_pos <= length(f.field_text)
),
counts AS (
    SELECT surface, entity, count(*) AS links FROM sliced
    WHERE surface IN (SELECT surface FROM priors) GROUP BY surface, entity
),
surface_links AS (SELECT surface, sum(links) AS total FROM counts GROUP BY surface),
listed AS (SELECT surface, entity, prior FROM priors WHERE surface IN (SELECT surface FROM surface_links)),
joined AS (
    SELECT coalesce(l.surface, c.surface) AS surface, coalesce(l.entity, c.entity) AS entity, l.prior,
           coalesce(c.links, 0) AS links
    FROM listed l FULL JOIN counts c ON l.surface = c.surface AND l.entity = c.entity
)
SELECT j.surface, j.entity, j.prior, CAST(j.links AS BIGINT) AS links, j.links / t.total AS link_share
FROM joined j JOIN surface_links t ON j.surface = t.surface
