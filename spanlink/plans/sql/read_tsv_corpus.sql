-- Passage lines stripped and split on TAB into exactly two parts.
WITH s AS (
    SELECT line_id, regexp_replace(line, '^[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+$', '', 'g') AS stripped FROM passage_lines
),
p AS (SELECT line_id, stripped, string_split(stripped, chr(9)) AS parts FROM s)
SELECT line_id, parts[1] AS identifier, parts[2] AS body FROM p WHERE stripped <> '' AND len(parts) = 2
