-- Compaction keeps every row.
SELECT identifier, field, text, start_pos, end_pos, score, tag FROM mentions
