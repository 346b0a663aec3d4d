-- Entries added and removed between consecutive daily vocabularies, per model field.
WITH fields AS (SELECT field FROM field_spec WHERE list_pos IS NOT NULL),
pts AS (SELECT DISTINCT pt FROM sample_train),
vals AS (
  SELECT v.pt, v.field, coalesce(nullif(lower(v.value), ''), 'null') AS value
  FROM (SELECT * EXCLUDE (ctr_label, imp_id, sample_date) FROM sample_train
        WHERE imp_id IS NOT NULL AND imp_id <> 'b')
       UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (pt)))) v
  JOIN fields f USING (field)
  UNION
  SELECT pt, field, 'null' FROM pts, fields
), ordered AS (
  SELECT pt, lag(pt) OVER (ORDER BY pt) AS previous_pt FROM pts
), cur AS (
  SELECT o.pt, o.previous_pt, v.field, v.value FROM ordered o JOIN vals v USING (pt) WHERE o.previous_pt IS NOT NULL
), prev AS (
  SELECT o.pt, o.previous_pt, v.field, v.value FROM ordered o JOIN vals v ON v.pt = o.previous_pt
)
SELECT pt, previous_pt, field,
       count(*) FILTER (WHERE in_cur) AS entries,
       count(*) FILTER (WHERE in_cur AND NOT in_prev) AS added,
       count(*) FILTER (WHERE in_prev AND NOT in_cur) AS removed
FROM (
  SELECT coalesce(c.pt, p.pt) AS pt, coalesce(c.previous_pt, p.previous_pt) AS previous_pt,
         coalesce(c.field, p.field) AS field, c.value IS NOT NULL AS in_cur, p.value IS NOT NULL AS in_prev
  FROM cur c FULL JOIN prev p ON c.pt = p.pt AND c.field = p.field AND c.value = p.value
)
GROUP BY ALL
