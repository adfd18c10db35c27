-- Pairs of distinct entities linked in the same document field.
WITH s AS (SELECT DISTINCT doc_id, field, entity FROM entity_links)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS fields, count(DISTINCT a.doc_id) AS documents
FROM s a JOIN s b ON a.doc_id = b.doc_id AND a.field = b.field AND a.entity < b.entity
GROUP BY a.entity, b.entity
