-- Position of each docid's last line in (shard, byte_offset) order.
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
, numbered AS (
    SELECT shard, byte_offset, row_number() OVER (ORDER BY shard, byte_offset) - 1 AS line_no FROM corpus_lines
)
SELECT o.docid, CAST(max(n.line_no) AS BIGINT) AS doc_order, count(*) AS n_lines
FROM ok_lines o JOIN numbered n ON o.shard = n.shard AND o.byte_offset = n.byte_offset
GROUP BY o.docid
