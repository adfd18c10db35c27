-- Mention counts and detector score statistics per field and tag.
SELECT field, tag, count(*) AS mentions, count(DISTINCT identifier) AS documents,
       avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
FROM mentions GROUP BY field, tag
