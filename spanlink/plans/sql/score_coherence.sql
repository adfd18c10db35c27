-- Coherence of each pruned candidate with up to five mentions on each side.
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
),
piece_lists AS (
    SELECT identifier, field,
           regexp_extract_all(field_text, '(?s)[\p{L}\p{M}\p{Nd}_\x{200C}\x{FE0F}\x{FEFF}]+|[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+|.') AS ps
    FROM fields
),
pieces AS (
    SELECT identifier, field, unnest(ps) AS raw, unnest(range(len(ps))) AS pos FROM piece_lists
),
placed AS (
    SELECT identifier, field, pos, raw,
           coalesce(sum(length(raw)) OVER (PARTITION BY identifier, field ORDER BY pos
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start_pos
    FROM pieces
),
tokens AS (
    SELECT identifier, field,
           CAST(row_number() OVER (PARTITION BY identifier, field ORDER BY pos) - 1 AS INTEGER) AS token_no,
           replace(replace(replace(raw, chr(8204), ''), chr(65039), ''), chr(65279), '') AS text, CAST(start_pos AS BIGINT) AS start_pos,
           CAST(start_pos + length(raw) AS BIGINT) AS end_pos
    FROM placed
    WHERE NOT regexp_full_match(raw, '[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+') AND replace(replace(replace(raw, chr(8204), ''), chr(65039), ''), chr(65279), '') <> ''
),
trimmed AS (
    SELECT regexp_replace(surface, '^[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\f\r \x1c-\x1f\x85\p{Z}]+$', '', 'g') AS surface,
           entity, link_count
    FROM aliases
),
totals AS (
    SELECT surface, entity, CAST(sum(link_count) AS BIGINT) AS link_count
    FROM trimmed WHERE surface <> '' GROUP BY surface, entity HAVING sum(link_count) > 0
),
priors AS (
    SELECT surface, entity, link_count, link_count / sum(link_count) OVER (PARTITION BY surface) AS prior,
           CAST(row_number() OVER (PARTITION BY surface ORDER BY link_count DESC, entity) AS INTEGER) AS rank
    FROM totals
),
fitting AS (
    SELECT m.identifier, m.field, m.start_pos, m.end_pos, m.score, m.tag,
           replace(replace(replace(substring(f.field_text, m.start_pos + 1, m.end_pos - m.start_pos), chr(8204), ''), chr(65039), ''), chr(65279), '') AS surface
    FROM mentions m JOIN fields f ON m.identifier = f.identifier AND m.field = f.field
    WHERE 0 <= m.start_pos AND m.start_pos < m.end_pos AND m.end_pos <= length(f.field_text)
),
keys AS (
    SELECT * FROM fitting
    QUALIFY row_number() OVER (PARTITION BY identifier, field, start_pos, end_pos
                               ORDER BY score DESC, tag ASC NULLS LAST) = 1
),
cands AS (
    SELECT k.identifier, k.field, k.start_pos, k.end_pos, p.entity, p.prior, p.rank, false AS matched_lower
    FROM keys k JOIN priors p ON p.surface = k.surface
    UNION ALL
    SELECT k.identifier, k.field, k.start_pos, k.end_pos, p.entity, p.prior, p.rank, true AS matched_lower
    FROM keys k JOIN priors p ON p.surface = lower(k.surface)
    WHERE k.surface NOT IN (SELECT surface FROM priors)
),
bounds AS (
    SELECT k.*, lt.token_no AS last_left
    FROM (SELECT identifier, field, start_pos, end_pos, surface FROM keys) k ASOF LEFT JOIN tokens lt
      ON k.identifier = lt.identifier AND k.field = lt.field AND k.start_pos >= lt.end_pos
),
bounds2 AS (
    SELECT b.*, rt.token_no AS first_right
    FROM bounds b ASOF LEFT JOIN tokens rt
      ON b.identifier = rt.identifier AND b.field = rt.field AND b.end_pos <= rt.start_pos
),
lefts AS (
    SELECT b.identifier, b.field, b.start_pos, b.end_pos, list(t.text ORDER BY t.token_no) AS l
    FROM bounds2 b JOIN tokens t ON b.identifier = t.identifier AND b.field = t.field
     AND t.token_no BETWEEN b.last_left - 49 AND b.last_left
    GROUP BY ALL
),
rights AS (
    SELECT b.identifier, b.field, b.start_pos, b.end_pos, list(t.text ORDER BY t.token_no) AS r
    FROM bounds2 b JOIN tokens t ON b.identifier = t.identifier AND b.field = t.field
     AND t.token_no BETWEEN b.first_right AND b.first_right + 49
    GROUP BY ALL
),
ctx AS (
SELECT b.identifier, b.field, b.start_pos, b.end_pos, b.surface, coalesce(l.l, []) AS "left", coalesce(r.r, []) AS "right"
FROM bounds2 b
LEFT JOIN lefts l ON b.identifier = l.identifier AND b.field = l.field AND b.start_pos = l.start_pos AND b.end_pos = l.end_pos
LEFT JOIN rights r ON b.identifier = r.identifier AND b.field = r.field AND b.start_pos = r.start_pos AND b.end_pos = r.end_pos
),
raw_items AS (
    SELECT identifier, field, start_pos, end_pos, unnest("left") AS word, len("left") - generate_subscripts("left", 1) + 1 AS distance, 0 AS side FROM ctx
    UNION ALL
    SELECT identifier, field, start_pos, end_pos, unnest("right") AS word, generate_subscripts("right", 1) AS distance, 1 AS side FROM ctx
),
items AS (
    SELECT i.identifier, i.field, i.start_pos, i.end_pos, lower(i.word) AS word, i.distance, i.side,
           CAST(w.vector AS DOUBLE[]) AS vec
    FROM raw_items i JOIN word_vectors w ON lower(i.word) = w.word WHERE w.vector IS NOT NULL
),
elems AS (
    SELECT identifier, field, start_pos, end_pos, unnest(vec) AS v, generate_subscripts(vec, 1) AS j FROM items
),
ctx_vec AS (
    SELECT identifier, field, start_pos, end_pos, list(s ORDER BY j) AS cv FROM (SELECT identifier, field, start_pos, end_pos, j, sum(v) AS s FROM elems GROUP BY identifier, field, start_pos, end_pos, j) GROUP BY identifier, field, start_pos, end_pos
),
ev AS (SELECT entity, CAST(vector AS DOUBLE[]) AS ev FROM kb_entities),
scored AS (
    SELECT c.identifier, c.field, c.start_pos, c.end_pos, c.entity, c.prior, c.rank,
           coalesce(list_dot_product(e.ev, x.cv), 0.0) AS ctx_sim
    FROM cands c LEFT JOIN ctx_vec x ON c.identifier = x.identifier AND c.field = x.field AND c.start_pos = x.start_pos AND c.end_pos = x.end_pos LEFT JOIN ev e ON c.entity = e.entity
    WHERE c.rank <= 30
),
pruned AS (
    SELECT identifier, field, start_pos, end_pos, entity, prior, ctx_sim, CASE WHEN rank <= 4 THEN 'prior' ELSE 'context' END AS kept_by
    FROM scored
    QUALIFY rank <= 4 OR row_number() OVER (PARTITION BY identifier, field, start_pos, end_pos ORDER BY rank <= 4 DESC, ctx_sim DESC, entity) <= 7
),
ords AS (
    SELECT identifier, field, start_pos, end_pos, row_number() OVER (PARTITION BY identifier, field ORDER BY start_pos, end_pos) AS ordinal
    FROM (SELECT DISTINCT identifier, field, start_pos, end_pos FROM pruned)
),
nb AS (
    SELECT a.identifier, a.field, a.start_pos, a.end_pos, b.start_pos AS n_start, b.end_pos AS n_end
    FROM ords a JOIN ords b ON a.identifier = b.identifier AND a.field = b.field
     AND b.ordinal <> a.ordinal AND abs(b.ordinal - a.ordinal) <= 5
),
pv AS (SELECT p.*, e.ev FROM pruned p LEFT JOIN ev e ON p.entity = e.entity),
best AS (
    SELECT c.identifier, c.field, c.start_pos, c.end_pos, c.entity, nb.n_start, nb.n_end,
           max(coalesce(list_dot_product(c.ev, d.ev), 0.0)) AS b
    FROM pv c JOIN nb ON c.identifier = nb.identifier AND c.field = nb.field AND c.start_pos = nb.start_pos AND c.end_pos = nb.end_pos
    JOIN pv d ON d.identifier = nb.identifier AND d.field = nb.field AND d.start_pos = nb.n_start AND d.end_pos = nb.n_end
    GROUP BY ALL
),
coh AS (SELECT identifier, field, start_pos, end_pos, entity, avg(b) AS coherence, count(*) AS n FROM best GROUP BY identifier, field, start_pos, end_pos, entity)
SELECT p.identifier, p.field, p.start_pos, p.end_pos, p.entity, coalesce(c.coherence, 0.0) AS coherence,
       CAST(coalesce(c.n, 0) AS INTEGER) AS n_neighbours
FROM pruned p LEFT JOIN coh c ON p.identifier = c.identifier AND p.field = c.field AND p.start_pos = c.start_pos AND p.end_pos = c.end_pos AND p.entity = c.entity
