-- Frequency and share of every raw value of every feature of the newest training day.
WITH d AS (
  SELECT strftime(strptime(max(sample_date), '%Y%m%d') + INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM sample_train
), rows AS (
  SELECT * EXCLUDE (ctr_label, imp_id, sample_date, pt) FROM sample_train WHERE pt = (SELECT day FROM d)
)
SELECT column_name, value, count(*) AS cnt, count(*) / (SELECT count(*) FROM rows) AS share
FROM rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY ALL
