-- Spans of consecutive capitalised tokens with their mean token score.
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
, tagged AS (
    SELECT identifier, field, token_no, start_pos, end_pos, least(1.0, length(text) / 10.0) AS s,
           token_no - row_number() OVER (PARTITION BY identifier, field ORDER BY token_no) AS grp
    FROM tokens WHERE regexp_matches(text, '^\p{Lu}')
),
spans AS (
    SELECT identifier, field, min(start_pos) AS start_pos, max(end_pos) AS end_pos, avg(s) AS score
    FROM tagged GROUP BY identifier, field, grp
)
SELECT s.identifier, s.field, replace(replace(replace(substring(f.field_text, s.start_pos + 1, s.end_pos - s.start_pos), chr(8204), ''), chr(65039), ''), chr(65279), '') AS text,
       s.start_pos, s.end_pos, s.score, 'MISC' AS tag
FROM spans s JOIN fields f ON s.identifier = f.identifier AND s.field = f.field
