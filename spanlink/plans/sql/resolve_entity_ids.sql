-- One page id per display title.
WITH t AS (SELECT title, count(DISTINCT page_id) AS n_ids, min(page_id) AS min_id FROM entity_ids GROUP BY title),
o AS (SELECT title, min(page_id) AS page_id FROM title_overrides GROUP BY title)
SELECT t.title, coalesce(o.page_id, t.min_id) AS page_id, t.n_ids,
       CASE WHEN o.page_id IS NOT NULL THEN 'override' WHEN t.n_ids = 1 THEN 'single' ELSE 'conflict' END AS resolved_by
FROM t LEFT JOIN o ON t.title = o.title
