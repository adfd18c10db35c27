-- Surface and up to 50 tokens on each side of every mention.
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
piece_lists AS (
    SELECT identifier, field,
           regexp_extract_all(field_text, '(?s)[\p{L}\p{M}\p{Nd}_\x{200C}\x{FE0F}\x{FEFF}]+|[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+|.') AS ps
    FROM fields
),
pieces AS (
    SELECT identifier, field, unnest(ps) AS raw, unnest(range(len(ps))) AS pos FROM piece_lists
),
placed AS (
    SELECT identifier, field, pos, raw,
           coalesce(sum(length(raw)) OVER (PARTITION BY identifier, field ORDER BY pos
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_pos
    FROM pieces
),
tokens AS (
    SELECT identifier, field,
           CAST(row_number() OVER (PARTITION BY identifier, field ORDER BY pos) - 1 AS INTEGER) AS token_no,
           replace(replace(replace(raw, chr(8204), ''), chr(65039), ''), chr(65279), '') AS text, CAST(start_pos AS BIGINT) AS start_pos,
           CAST(start_pos + length(raw) AS BIGINT) AS end_pos
    FROM placed
    WHERE NOT regexp_full_match(raw, '[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+') AND replace(replace(replace(raw, chr(8204), ''), chr(65039), ''), chr(65279), '') <> ''
)
, fitting AS (
    SELECT DISTINCT m.identifier, m.field, m.start_pos, m.end_pos,
           replace(replace(replace(substring(f.field_text, m.start_pos + 1, m.end_pos - m.start_pos), chr(8204), ''), chr(65039), ''), chr(65279), '') AS surface
    FROM mentions m JOIN fields f ON m.identifier = f.identifier AND m.field = f.field
    WHERE 0 <= m.start_pos AND m.start_pos < m.end_pos AND m.end_pos <= length(f.field_text)
),
bounds AS (
    SELECT k.*, lt.token_no AS last_left
    FROM fitting k ASOF LEFT JOIN tokens lt
      ON k.identifier = lt.identifier AND k.field = lt.field AND k.start_pos >= lt.end_pos
),
bounds2 AS (
    SELECT b.*, rt.token_no AS first_right
    FROM bounds b ASOF LEFT JOIN tokens rt
      ON b.identifier = rt.identifier AND b.field = rt.field AND b.end_pos <= rt.start_pos
),
lefts AS (
    SELECT b.identifier, b.field, b.start_pos, b.end_pos, list(t.text ORDER BY t.token_no) AS l
    FROM bounds2 b JOIN tokens t ON b.identifier = t.identifier AND b.field = t.field
     AND t.token_no BETWEEN b.last_left - 49 AND b.last_left
    GROUP BY ALL
),
rights AS (
    SELECT b.identifier, b.field, b.start_pos, b.end_pos, list(t.text ORDER BY t.token_no) AS r
    FROM bounds2 b JOIN tokens t ON b.identifier = t.identifier AND b.field = t.field
     AND t.token_no BETWEEN b.first_right AND b.first_right + 49
    GROUP BY ALL
)
SELECT b.identifier, b.field, b.start_pos, b.end_pos, b.surface, coalesce(l.l, []) AS "left", coalesce(r.r, []) AS "right"
FROM bounds2 b
LEFT JOIN lefts l ON b.identifier = l.identifier AND b.field = l.field AND b.start_pos = l.start_pos AND b.end_pos = l.end_pos
LEFT JOIN rights r ON b.identifier = r.identifier AND b.field = r.field AND b.start_pos = r.start_pos AND b.end_pos = r.end_pos
