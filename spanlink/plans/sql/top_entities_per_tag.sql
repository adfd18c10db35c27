-- Ten most linked entities per detector tag over deduplicated links.
WITH d AS (
    SELECT doc_id, field, start_pos, end_pos, entity, arg_max(tag, ed_score) AS tag
    FROM entity_links GROUP BY doc_id, field, start_pos, end_pos, entity
),
c AS (SELECT tag, entity, count(*) AS links FROM d GROUP BY tag, entity)
SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY links DESC, entity) AS INTEGER) AS rank, entity, links
FROM c QUALIFY rank <= 10
