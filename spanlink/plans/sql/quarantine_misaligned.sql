-- Mention rows of fields without any misaligned row.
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
),
numbered AS (SELECT *, row_number() OVER () AS rid FROM mentions),
checked AS (
    SELECT m.identifier, m.field, m.text, m.start_pos, m.end_pos, m.score, m.tag, m.rid,
           d.docid IS NOT NULL AS known, f.field_text IS NOT NULL AS field_ok,
           f.field_text IS NOT NULL AND 0 <= m.start_pos AND m.start_pos < m.end_pos
               AND m.end_pos <= length(f.field_text) AS offsets_ok,
           replace(replace(replace(substring(f.field_text, m.start_pos + 1, m.end_pos - m.start_pos), chr(8204), ''), chr(65039), ''), chr(65279), '') AS surface
    FROM numbered m LEFT JOIN docs d ON m.identifier = d.docid
    LEFT JOIN fields f ON m.identifier = f.identifier AND m.field = f.field
)
, bad AS (
    SELECT DISTINCT identifier, field FROM checked
    WHERE NOT (known AND field_ok AND offsets_ok AND surface = text)
)
SELECT c.identifier, c.field, c.text, c.start_pos, c.end_pos, c.score, c.tag
FROM checked c ANTI JOIN bad b ON c.identifier = b.identifier AND c.field = b.field
