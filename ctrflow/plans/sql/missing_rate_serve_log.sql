-- Missing rate of each served feature and serving field per serving day.
WITH long AS (
  SELECT pt, column_name, value
  FROM (SELECT * EXCLUDE (uid, log_time, settle_type) FROM serve_log)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (pt))))
)
SELECT pt, column_name, count(*) AS total,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> '') AS present,
       count(*) FILTER (WHERE value IS NULL) AS null_rows,
       100.0 * (1 - count(*) FILTER (WHERE value IS NOT NULL AND value <> '') / count(*)) AS missing_rate
FROM long GROUP BY ALL
