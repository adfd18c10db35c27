-- Per shard, where an interrupted detection run restarts.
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
, hit AS (SELECT DISTINCT identifier FROM mentions),
cuts AS (SELECT d.shard, max(d.byte_offset) AS cut FROM docs d JOIN hit ON d.docid = hit.identifier GROUP BY d.shard),
shards AS (SELECT DISTINCT shard FROM corpus_lines)
SELECT s.shard, c.cut,
       count(d.docid) FILTER (WHERE d.byte_offset < c.cut) AS done_docs,
       count(d.docid) FILTER (WHERE c.cut IS NULL OR d.byte_offset >= c.cut) AS todo_docs
FROM shards s LEFT JOIN cuts c ON s.shard = c.shard LEFT JOIN docs d ON s.shard = d.shard
GROUP BY s.shard, c.cut
