-- Links per stored entity title after removing repeated link rows.
WITH d AS (
    SELECT doc_id, field, start_pos, end_pos, entity, max(ed_score) AS ed_score
    FROM entity_links GROUP BY doc_id, field, start_pos, end_pos, entity
)
SELECT entity, count(*) AS links, count(DISTINCT doc_id) AS documents, avg(ed_score) AS mean_ed_score
FROM d GROUP BY entity
