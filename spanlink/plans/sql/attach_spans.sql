-- Each field's raw text with its sorted mention spans.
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
),
fields AS (
    SELECT docid AS identifier, f.field, f.field_text
    FROM docs, unnest([{'field': 0::BIGINT, 'field_text': title}, {'field': 1::BIGINT, 'field_text': headings},
                       {'field': 2::BIGINT, 'field_text': body}]) AS u(f)
    WHERE f.field_text IS NOT NULL
)
, m AS (SELECT DISTINCT identifier, field, text, start_pos, end_pos, score, tag FROM mentions)
SELECT f.identifier, f.field, f.field_text,
       list({'start_pos': m.start_pos, 'length': m.end_pos - m.start_pos, 'tag': m.tag, 'score': m.score}
            ORDER BY m.start_pos, m.end_pos - m.start_pos, m.tag NULLS FIRST, m.score NULLS FIRST) AS spans
FROM m JOIN fields f ON m.identifier = f.identifier AND m.field = f.field
GROUP BY f.identifier, f.field, f.field_text
