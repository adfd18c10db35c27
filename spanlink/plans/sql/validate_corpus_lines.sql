-- Status of every raw corpus line by its first failing check.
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
, status AS (
    SELECT c.shard, c.byte_offset, o.docid,
           CASE WHEN NOT coalesce(json_valid(c.line) AND json_type(c.line) = 'OBJECT', false) THEN 'not_json'
                WHEN o.docid IS NULL THEN 'no_docid'
                WHEN (c.shard, c.byte_offset) <> (d.shard, d.byte_offset) THEN 'repeated_id'
                WHEN coalesce(length(d2.title), 0) = 0 AND coalesce(length(d2.headings), 0) = 0
                     AND coalesce(length(d2.body), 0) = 0 THEN 'no_text'
                ELSE 'ok' END AS status
    FROM corpus_lines c
    LEFT JOIN ok_lines o ON c.shard = o.shard AND c.byte_offset = o.byte_offset
    LEFT JOIN docs d ON o.docid = d.docid
    LEFT JOIN (
        SELECT shard, byte_offset,
               CASE WHEN json_type(line, '$.title') = 'VARCHAR' THEN json_extract_string(line, '$.title') END AS title,
               CASE WHEN json_type(line, '$.headings') = 'VARCHAR' THEN json_extract_string(line, '$.headings') END AS headings,
               CASE WHEN json_type(line, '$.body') = 'VARCHAR' THEN json_extract_string(line, '$.body') END AS body
        FROM ok_lines) d2 ON c.shard = d2.shard AND c.byte_offset = d2.byte_offset
)
SELECT shard, byte_offset, docid, status FROM status
