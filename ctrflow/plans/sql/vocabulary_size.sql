-- Entries, fields and largest id of the newest day's vocabulary (the day after the newest serving day).
WITH d AS (
  SELECT strftime(strptime(max(sample_date), '%Y%m%d') + INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM sample_train
), rows AS (
  SELECT * FROM sample_train WHERE pt = (SELECT day FROM d) AND imp_id IS NOT NULL AND imp_id <> 'b'
), fields AS (
  SELECT field FROM field_spec WHERE list_pos IS NOT NULL
), vals AS (
  SELECT f.field, coalesce(nullif(lower(v.value), ''), 'null') AS value
  FROM (SELECT * FROM rows UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (ctr_label, imp_id, sample_date, pt))))) v
  JOIN fields f ON f.field = v.field
  UNION
  SELECT field, 'null' FROM fields
)
SELECT strftime(strptime((SELECT day FROM d), '%Y-%m-%d'), '%Y%m%d') AS pt,
       count(*) AS feature_size, count(DISTINCT field)::INTEGER AS field_size, count(*) - 1 AS max_id
FROM vals
