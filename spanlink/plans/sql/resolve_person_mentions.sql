-- Short names take the averaged candidates of longer person mentions of the same field.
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
top30 AS (SELECT * FROM cands WHERE rank <= 30),
persons AS (
    SELECT t.identifier, t.field, t.start_pos, t.end_pos, k.surface
    FROM top30 t JOIN kb_entities e ON t.entity = e.entity AND e.is_person
    JOIN keys k ON t.identifier = k.identifier AND t.field = k.field AND t.start_pos = k.start_pos AND t.end_pos = k.end_pos
    WHERE t.rank = 1
),
pairs AS (
    SELECT m.identifier, m.field, m.start_pos, m.end_pos, l.start_pos AS l_start, l.end_pos AS l_end
    FROM keys m JOIN persons l ON m.identifier = l.identifier AND m.field = l.field
     AND (m.start_pos <> l.start_pos OR m.end_pos <> l.end_pos)
     AND length(l.surface) > length(m.surface)
     AND contains(' ' || l.surface || ' ', ' ' || m.surface || ' ')
),
sizes AS (SELECT identifier, field, start_pos, end_pos, count(*) AS n_l FROM pairs GROUP BY identifier, field, start_pos, end_pos),
borrowed AS (
    SELECT p.identifier, p.field, p.start_pos, p.end_pos, c.entity, sum(c.prior) / any_value(s.n_l) AS prior
    FROM pairs p JOIN top30 c ON p.identifier = c.identifier AND p.field = c.field AND p.l_start = c.start_pos AND p.l_end = c.end_pos
    JOIN sizes s ON p.identifier = s.identifier AND p.field = s.field AND p.start_pos = s.start_pos AND p.end_pos = s.end_pos
    GROUP BY p.identifier, p.field, p.start_pos, p.end_pos, c.entity
)
SELECT identifier, field, start_pos, end_pos, entity, prior, rank, resolved FROM (
    SELECT identifier, field, start_pos, end_pos, entity, prior,
           CAST(row_number() OVER (PARTITION BY identifier, field, start_pos, end_pos ORDER BY prior DESC, entity) AS INTEGER) AS rank, true AS resolved
    FROM borrowed
) WHERE rank <= 30
UNION ALL
SELECT t.identifier, t.field, t.start_pos, t.end_pos, t.entity, t.prior, t.rank, false AS resolved
FROM top30 t ANTI JOIN sizes s ON t.identifier = s.identifier AND t.field = s.field AND t.start_pos = s.start_pos AND t.end_pos = s.end_pos
