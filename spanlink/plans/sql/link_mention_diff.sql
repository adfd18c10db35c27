-- Mention keys and link keys compared side by side.
WITH m AS (SELECT identifier AS doc_id, field, start_pos, end_pos, tag FROM mentions),
l AS (SELECT doc_id, field, start_pos, end_pos, tag FROM entity_links),
mk AS (SELECT DISTINCT doc_id, field, start_pos, end_pos FROM m),
lk AS (SELECT DISTINCT doc_id, field, start_pos, end_pos FROM l),
same AS (
    SELECT DISTINCT m.doc_id, m.field, m.start_pos, m.end_pos FROM m JOIN l
      ON m.doc_id = l.doc_id AND m.field = l.field AND m.start_pos = l.start_pos AND m.end_pos = l.end_pos
     AND m.tag IS NOT DISTINCT FROM l.tag
),
k AS (
    SELECT coalesce(mk.doc_id, lk.doc_id) AS doc_id, coalesce(mk.field, lk.field) AS field,
           coalesce(mk.start_pos, lk.start_pos) AS start_pos, coalesce(mk.end_pos, lk.end_pos) AS end_pos,
           CASE WHEN mk.doc_id IS NOT NULL AND lk.doc_id IS NOT NULL THEN 'both'
                WHEN mk.doc_id IS NOT NULL THEN 'mention_only' ELSE 'link_only' END AS side
    FROM mk FULL JOIN lk
      ON mk.doc_id = lk.doc_id AND mk.field = lk.field AND mk.start_pos = lk.start_pos AND mk.end_pos = lk.end_pos
)
SELECT k.doc_id, k.field, k.start_pos, k.end_pos, k.side, (k.side = 'both' AND same.doc_id IS NULL) AS tag_differs
FROM k LEFT JOIN same
  ON k.doc_id = same.doc_id AND k.field = same.field AND k.start_pos = same.start_pos AND k.end_pos = same.end_pos
