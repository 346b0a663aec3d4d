-- Rows filed under a different day than their event date, per table and partition.
WITH r AS (
  SELECT 'serve_log' AS table_name, pt,
         try_strptime(pt, '%Y%m%d')::DATE AS pt_date, CAST(log_time AS DATE) AS expected FROM serve_log
  UNION ALL
  SELECT 'access_log', pt, try_strptime(pt, '%Y%m%d')::DATE, CAST(req_time AS DATE) FROM access_log
  UNION ALL
  SELECT 'sample_train', pt, try_strptime(pt, '%Y-%m-%d')::DATE,
         (try_strptime(sample_date, '%Y%m%d') + INTERVAL 1 DAY)::DATE FROM sample_train
  UNION ALL
  SELECT 'sample_test', pt, try_strptime(pt, '%Y-%m-%d')::DATE,
         (try_strptime(sample_date, '%Y%m%d') + INTERVAL 1 DAY)::DATE FROM sample_test
)
SELECT table_name, pt, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(pt_date <> expected, true)) AS off_rows,
       coalesce(max(abs(pt_date - expected)) FILTER (WHERE coalesce(pt_date <> expected, true)), 0)::INTEGER
         AS max_shift_days
FROM r
GROUP BY table_name, pt
