-- Links and documents per entity and ISO week of document arrival (UTC).
WITH ok_lines AS (
    SELECT shard, byte_offset, line, ingested_at, json_extract_string(line, '$.docid') AS docid
    FROM corpus_lines
    WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.docid') = 'VARCHAR'
),
docs AS (
    SELECT docid,
           CASE WHEN json_type(line, '$.title') = 'VARCHAR' THEN json_extract_string(line, '$.title') END AS title,
           CASE WHEN json_type(line, '$.headings') = 'VARCHAR' THEN json_extract_string(line, '$.headings') END AS headings,
           CASE WHEN json_type(line, '$.body') = 'VARCHAR' THEN json_extract_string(line, '$.body') END AS body,
           shard, byte_offset, ingested_at
    FROM ok_lines
    QUALIFY row_number() OVER (PARTITION BY docid ORDER BY shard DESC, byte_offset DESC) = 1
)
, d AS (SELECT DISTINCT doc_id, field, start_pos, end_pos, entity FROM entity_links)
SELECT d.entity, CAST(date_trunc('week', timezone('UTC', docs.ingested_at)) AS DATE) AS week,
       count(*) AS links, count(DISTINCT d.doc_id) AS documents
FROM d JOIN docs ON d.doc_id = docs.docid
GROUP BY d.entity, week
