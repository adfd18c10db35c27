-- Pairs of distinct mention keys of one field whose half-open ranges intersect.
WITH d AS (SELECT DISTINCT identifier, field, start_pos, end_pos FROM mentions WHERE start_pos < end_pos)
SELECT a.identifier, a.field, a.start_pos AS a_start, a.end_pos AS a_end, b.start_pos AS b_start, b.end_pos AS b_end
FROM d a JOIN d b
  ON a.identifier = b.identifier AND a.field = b.field
 AND (a.start_pos < b.start_pos OR (a.start_pos = b.start_pos AND a.end_pos < b.end_pos))
 AND a.start_pos < b.end_pos AND b.start_pos < a.end_pos
