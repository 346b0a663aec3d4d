-- Per serving day: served keys, labelled keys (samples of the next day), matches, and keys
-- served that day found only in later sample partitions.
WITH served AS (
  SELECT DISTINCT pt AS d, imp_id FROM serve_log WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), samples AS (
  SELECT imp_id, try_strptime(pt, '%Y-%m-%d')::DATE AS pt_date FROM sample_train
  WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
  UNION ALL
  SELECT imp_id, try_strptime(pt, '%Y-%m-%d')::DATE FROM sample_test
  WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), labelled AS (
  SELECT DISTINCT strftime(pt_date - INTERVAL 1 DAY, '%Y%m%d') AS d, imp_id FROM samples WHERE pt_date IS NOT NULL
), both_sides AS (
  SELECT coalesce(s.d, l.d) AS d, coalesce(s.imp_id, l.imp_id) AS imp_id, s.imp_id IS NOT NULL AS s,
         l.imp_id IS NOT NULL AS l
  FROM served s FULL JOIN labelled l ON s.d = l.d AND s.imp_id = l.imp_id
), late AS (
  SELECT b.d, count(DISTINCT b.imp_id) AS late_labels
  FROM both_sides b JOIN samples x ON x.imp_id = b.imp_id
  WHERE b.s AND NOT b.l AND x.pt_date > (strptime(b.d, '%Y%m%d') + INTERVAL 1 DAY)::DATE
  GROUP BY b.d
)
SELECT d AS sample_date, count(*) FILTER (WHERE s) AS served_keys, count(*) FILTER (WHERE l) AS labelled_keys,
       count(*) FILTER (WHERE s AND l) AS matched_keys, count(*) FILTER (WHERE s AND NOT l) AS served_only,
       count(*) FILTER (WHERE l AND NOT s) AS labelled_only, coalesce(max(late.late_labels), 0) AS late_labels
FROM both_sides LEFT JOIN late USING (d)
GROUP BY d
