-- Daily entropy (log base 2) and distinct count of each served feature, NULL its own value.
WITH long AS (
  SELECT pt, column_name, value
  FROM (SELECT pt, * EXCLUDE (uid, log_time, spm, imp_id, settle_type, pre_ctr, best_ticketid, pt) FROM serve_log)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (pt))))
), counts AS (
  SELECT pt, column_name, value, count(*) AS n FROM long GROUP BY ALL
)
SELECT pt, column_name, count(*) AS distinct_values,
       CASE WHEN count(*) > 1 THEN greatest(-sum(n / sum_n * log2(n / sum_n)), 0) ELSE 0.0 END AS entropy
FROM (SELECT *, sum(n) OVER (PARTITION BY pt, column_name) AS sum_n FROM counts)
GROUP BY pt, column_name
