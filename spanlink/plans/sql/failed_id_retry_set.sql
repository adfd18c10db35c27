-- Parsed documents of the recovered lines, one per docid.
WITH f AS (SELECT seq, identifier, string_split(identifier, '_') AS p FROM failed_ids),
g AS (
    SELECT seq, identifier,
           regexp_replace(p[len(p) - 1], '^[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+$', '', 'g') AS s,
           regexp_replace(p[len(p)], '^[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+$', '', 'g') AS o
    FROM f WHERE len(p) >= 3
),
wanted AS (
    SELECT seq, identifier, TRY_CAST(s AS INTEGER) AS shard, TRY_CAST(o AS BIGINT) AS byte_offset FROM g
    WHERE regexp_full_match(s, '[0-9]+') AND regexp_full_match(o, '[0-9]+')
),
recovered AS (
    SELECT w.seq, w.identifier, c.line, c.shard, c.byte_offset
    FROM wanted w JOIN corpus_lines c ON c.shard = w.shard AND c.byte_offset = w.byte_offset
)
, lines AS (SELECT DISTINCT shard, byte_offset, line FROM recovered
            WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.docid') = 'VARCHAR')
SELECT json_extract_string(line, '$.docid') AS docid,
       CASE WHEN json_type(line, '$.title') = 'VARCHAR' THEN json_extract_string(line, '$.title') END AS title,
       CASE WHEN json_type(line, '$.headings') = 'VARCHAR' THEN json_extract_string(line, '$.headings') END AS headings,
       CASE WHEN json_type(line, '$.body') = 'VARCHAR' THEN json_extract_string(line, '$.body') END AS body,
       shard, byte_offset
FROM lines
QUALIFY row_number() OVER (PARTITION BY json_extract_string(line, '$.docid') ORDER BY shard DESC, byte_offset DESC) = 1
