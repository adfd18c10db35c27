-- Links per (detector tag, knowledge-base type).
SELECT l.tag, k.entity_type, count(*) AS links, coalesce(l.tag <> k.entity_type, true) AS mismatch
FROM entity_links l LEFT JOIN kb_entities k ON l.entity = k.entity
GROUP BY l.tag, k.entity_type
