-- One mention row per key with its number of copies.
SELECT identifier, field, start_pos, end_pos, text, score, tag,
       count(*) OVER (PARTITION BY identifier, field, start_pos, end_pos) AS copies
FROM mentions
QUALIFY row_number() OVER (PARTITION BY identifier, field, start_pos, end_pos
                           ORDER BY score DESC, tag ASC NULLS LAST, text ASC) = 1
