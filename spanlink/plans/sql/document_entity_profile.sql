-- Bag of entities per linked document.
WITH d AS (SELECT DISTINCT doc_id, field, start_pos, end_pos, entity FROM entity_links),
c AS (SELECT doc_id, entity, count(*) AS cnt FROM d GROUP BY doc_id, entity)
SELECT doc_id, list({'entity': entity, 'count': cnt} ORDER BY cnt DESC, entity) AS entities,
       CAST(sum(cnt) AS BIGINT) AS n_links, count(*) AS n_entities
FROM c GROUP BY doc_id
