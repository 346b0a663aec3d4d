-- The newest day's one-hot vocabulary: dense ids by field order, then value in code-point order.
WITH d AS (
  SELECT strftime(strptime(max(sample_date), '%Y%m%d') + INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM sample_train
), rows AS (
  SELECT * EXCLUDE (ctr_label, imp_id, sample_date, pt)
  FROM sample_train WHERE pt = (SELECT day FROM d) AND imp_id IS NOT NULL AND imp_id <> 'b'
), fields AS (
  SELECT field, code, list_pos FROM field_spec WHERE list_pos IS NOT NULL
), vals AS (
  SELECT f.list_pos, f.field, f.code, coalesce(nullif(lower(v.value), ''), 'null') AS value
  FROM (SELECT * FROM rows UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*)))) v
  JOIN fields f USING (field)
  UNION
  SELECT list_pos, field, code, 'null' FROM fields
)
SELECT list_pos, field, code, value, code || '_' || value AS feature_key,
       row_number() OVER (ORDER BY list_pos, value COLLATE "binary") - 1 AS feature_id
FROM vals
