-- Share of test (newest sample day) and served (the day before) values the newest vocabulary
-- does not know, per model field.
WITH d AS (
  SELECT strftime(strptime(max(sample_date), '%Y%m%d') + INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM sample_train
), fields AS (SELECT field FROM field_spec WHERE list_pos IS NOT NULL),
vocab AS (
  SELECT v.field, coalesce(nullif(lower(v.value), ''), 'null') AS value
  FROM (SELECT * EXCLUDE (ctr_label, imp_id, sample_date, pt) FROM sample_train
        WHERE pt = (SELECT day FROM d) AND imp_id IS NOT NULL AND imp_id <> 'b')
       UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*))) v
  JOIN fields USING (field)
  UNION
  SELECT field, 'null' FROM fields
), measured AS (
  SELECT 'test' AS source, v.field, coalesce(nullif(lower(v.value), ''), 'null') AS value
  FROM (SELECT * EXCLUDE (ctr_label, imp_id, sample_date, pt) FROM sample_test WHERE pt = (SELECT day FROM d))
       UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*))) v
  JOIN fields USING (field)
  UNION ALL
  SELECT 'served', v.field, coalesce(nullif(lower(v.value), ''), 'null')
  FROM (SELECT * EXCLUDE (uid, log_time, spm, imp_id, settle_type, pre_ctr, best_ticketid, pt) FROM serve_log
        WHERE pt = strftime(strptime((SELECT day FROM d), '%Y-%m-%d') - INTERVAL 1 DAY, '%Y%m%d'))
       UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(*))) v
  JOIN fields USING (field)
)
SELECT m.source, m.field, count(*) AS rows, count(*) FILTER (WHERE m.value = 'null') AS null_rows,
       count(*) FILTER (WHERE v.value IS NULL) AS unseen_rows,
       count(*) FILTER (WHERE v.value IS NULL) / count(*) AS unseen_rate
FROM measured m LEFT JOIN vocab v ON m.field = v.field AND m.value = v.value
GROUP BY ALL
