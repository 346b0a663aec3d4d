-- Distinct count (NULL as one value) and NULL rate of every column of the newest training day.
WITH d AS (
  SELECT strftime(strptime(max(sample_date), '%Y%m%d') + INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM sample_train
), rows AS (
  SELECT * FROM sample_train WHERE pt = (SELECT day FROM d)
), long AS (
  SELECT column_name, value FROM rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), p AS (
  SELECT column_name, count(*) AS rows, count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END)
           AS distinct_values,
         count(*) FILTER (WHERE value IS NULL) / count(*) AS null_rate
  FROM long GROUP BY ALL
)
SELECT column_name, rows, distinct_values, null_rate,
       distinct_values <= 10000 AND null_rate <= 0.5 AND distinct_values > 1 AS keep
FROM p
