-- Calibration buckets 0..19 per serving day and served media_id ('' and NULL their own groups).
WITH o AS (
  SELECT imp_id, pt AS sample_date, pre_ctr, media_id FROM serve_log
  WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), t AS (
  SELECT imp_id, strftime(try_strptime(pt, '%Y-%m-%d') - INTERVAL 1 DAY, '%Y%m%d') AS sample_date, ctr_label
  FROM sample_test WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), ok AS (
  SELECT o.sample_date, o.media_id, try_cast(o.pre_ctr AS DOUBLE) AS p, try_cast(t.ctr_label AS DOUBLE) AS y
  FROM o JOIN t ON o.imp_id = t.imp_id AND o.sample_date = t.sample_date
  WHERE try_cast(o.pre_ctr AS DOUBLE) IS NOT NULL AND try_cast(t.ctr_label AS DOUBLE) IS NOT NULL
), b AS (
  SELECT *, (19 - floor(p / 0.05))::INTEGER AS bucket FROM ok
)
SELECT sample_date, media_id, bucket,
       count(*) FILTER (WHERE y = 0) AS neg_cnt, count(*) FILTER (WHERE y = 1) AS pos_cnt,
       avg(p) AS pre_ctr_avg,
       count(*) FILTER (WHERE y = 1) / (count(*) FILTER (WHERE y = 0) + count(*) FILTER (WHERE y = 1)) AS stat_ctr
FROM b WHERE bucket BETWEEN 0 AND 19
GROUP BY ALL
