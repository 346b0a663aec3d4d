-- Missing rate of every sample column per split and partition.
WITH s AS (
  SELECT 'train' AS split, * FROM sample_train
  UNION ALL
  SELECT 'test' AS split, * FROM sample_test
), long AS (
  SELECT split, pt, column_name, value
  FROM s UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (split, pt))))
)
SELECT split, pt, column_name, count(*) AS total,
       count(*) FILTER (WHERE value IS NOT NULL AND value <> '') AS present,
       count(*) FILTER (WHERE value IS NULL) AS null_rows,
       100.0 * (1 - count(*) FILTER (WHERE value IS NOT NULL AND value <> '') / count(*)) AS missing_rate
FROM long GROUP BY ALL
