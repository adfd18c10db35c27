-- Inverted index from entity to sorted postings.
WITH d AS (SELECT DISTINCT doc_id, field, start_pos, end_pos, entity FROM entity_links)
SELECT entity,
       list({'doc_id': doc_id, 'field': field, 'start_pos': start_pos, 'end_pos': end_pos}
            ORDER BY doc_id, field, start_pos, end_pos) AS postings,
       count(DISTINCT doc_id) AS df
FROM d GROUP BY entity
