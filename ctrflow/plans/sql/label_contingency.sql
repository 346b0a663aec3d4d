-- Counts of each feature value by click label for the newest training day; NULL reads as 'null'.
WITH d AS (
  SELECT strftime(strptime(max(sample_date), '%Y%m%d') + INTERVAL 1 DAY, '%Y-%m-%d') AS day FROM sample_train
), rows AS (
  SELECT * EXCLUDE (imp_id, ticket_tag_3, sample_date, pt)
  FROM sample_train WHERE pt = (SELECT day FROM d) AND imp_id IS NOT NULL AND imp_id <> 'b'
)
SELECT column_name, coalesce(value, 'null') AS value, coalesce(ctr_label, 'null') AS label, count(*) AS cnt
FROM rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ctr_label))))
GROUP BY ALL
