-- Mentions numbered in order of the numeric suffix of their document id.
WITH m AS (
    SELECT CASE WHEN regexp_full_match(regexp_extract(identifier, '[^_]*$'), '[0-9]+')
                THEN TRY_CAST(regexp_extract(identifier, '[^_]*$') AS BIGINT) END AS id_num,
           identifier, field, start_pos, end_pos
    FROM mentions
)
SELECT CAST(row_number() OVER (ORDER BY id_num NULLS LAST, identifier, field, start_pos, end_pos) - 1 AS BIGINT) AS seq,
       id_num, identifier, field, start_pos, end_pos
FROM m
