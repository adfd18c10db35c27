-- Mentions linked by alias counts that include the external linker's choices, next to their links before.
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
fitting AS (
    SELECT m.identifier, m.field, m.start_pos, m.end_pos, m.score, m.tag,
           replace(replace(replace(substring(f.field_text, m.start_pos + 1, m.end_pos - m.start_pos), chr(8204), ''), chr(65039), ''), chr(65279), '') AS surface
    FROM mentions m JOIN fields f ON m.identifier = f.identifier AND m.field = f.field
    WHERE 0 <= m.start_pos AND m.start_pos < m.end_pos AND m.end_pos <= length(f.field_text)
),
keys AS (
    SELECT * FROM fitting
    QUALIFY row_number() OVER (PARTITION BY identifier, field, start_pos, end_pos
                               ORDER BY score DESC, tag ASC NULLS LAST) = 1
),
cands AS (
    SELECT k.identifier, k.field, k.start_pos, k.end_pos, p.entity, p.prior, p.rank, false AS matched_lower
    FROM keys k JOIN priors p ON p.surface = k.surface
    UNION ALL
    SELECT k.identifier, k.field, k.start_pos, k.end_pos, p.entity, p.prior, p.rank, true AS matched_lower
    FROM keys k JOIN priors p ON p.surface = lower(k.surface)
    WHERE k.surface NOT IN (SELECT surface FROM priors)
),
prior_links AS (
    SELECT k.identifier AS doc_id, k.field, k.start_pos, k.end_pos, c.entity, c.prior AS ed_score, k.tag, k.score AS md_score
    FROM keys k JOIN cands c ON k.identifier = c.identifier AND k.field = c.field
     AND k.start_pos = c.start_pos AND k.end_pos = c.end_pos AND c.rank = 1
)
, ext AS (
    SELECT doc_id, field, start_pos, end_pos, entity FROM entity_links
    QUALIFY row_number() OVER (PARTITION BY doc_id, field, start_pos, end_pos ORDER BY ed_score DESC, entity) = 1
),
chosen AS (
    SELECT regexp_replace(k.surface, '^[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+$', '', 'g') AS surface, e.entity
    FROM keys k JOIN ext e ON k.identifier = e.doc_id AND k.field = e.field AND k.start_pos = e.start_pos AND k.end_pos = e.end_pos
),
new_totals AS (
    SELECT surface, entity, sum(link_count) AS link_count
    FROM (SELECT surface, entity, link_count FROM totals UNION ALL SELECT surface, entity, 1 FROM chosen WHERE surface <> '')
    GROUP BY surface, entity
),
new_top AS (
    SELECT surface, entity, link_count / sum(link_count) OVER (PARTITION BY surface) AS prior FROM new_totals
    QUALIFY row_number() OVER (PARTITION BY surface ORDER BY link_count DESC, entity) = 1
)
SELECT k.identifier AS doc_id, k.field, k.start_pos, k.end_pos, coalesce(a.entity, b.entity) AS entity,
       coalesce(a.prior, b.prior) AS ed_score, k.tag, k.score AS md_score, o.entity AS old_entity
FROM keys k LEFT JOIN new_top a ON a.surface = k.surface LEFT JOIN new_top b ON b.surface = lower(k.surface)
LEFT JOIN prior_links o ON k.identifier = o.doc_id AND k.field = o.field AND k.start_pos = o.start_pos AND k.end_pos = o.end_pos
WHERE coalesce(a.entity, b.entity) IS NOT NULL
