-- Best trial of every stage of every search session: the highest finite AUC, the smallest
-- trial number on ties; stages without a finite AUC give no row.
WITH ledger AS (
WITH starts AS (
  SELECT log_path, arg_min(trim(regexp_extract(line, 'params:(.*)$', 1)), line_no) AS params_text,
         count(*) AS n_starts
  FROM train_log WHERE contains(line, ' start trial=') GROUP BY log_path
), aucs AS (
  SELECT log_path, max(a) AS max_auc, count(a) AS evals
  FROM (SELECT log_path, CASE WHEN isfinite(try_cast(v AS DOUBLE)) THEN try_cast(v AS DOUBLE) END AS a
        FROM (SELECT log_path, unnest(regexp_extract_all(line, 'auc = ([^,]*),', 1)) AS v FROM train_log))
  GROUP BY log_path
), paths AS (SELECT DISTINCT log_path FROM train_log)
SELECT p.log_path,
       regexp_extract(p.log_path, '^/logs/search/(\d{8})/(s[^/]+)/', 1) || '/' ||
         regexp_extract(p.log_path, '^/logs/search/(\d{8})/(s[^/]+)/', 2) AS session,
       try_cast(regexp_extract(p.log_path, 'stage(\d+)_trial(\d+)\.log$', 1) AS INTEGER) AS stage,
       try_cast(regexp_extract(p.log_path, 'stage(\d+)_trial(\d+)\.log$', 2) AS INTEGER) AS trial,
       CASE WHEN s.params_text IS NOT NULL AND s.params_text <> '' THEN
         map_from_entries(list_transform(string_split(s.params_text, ' '),
                                         lambda x: {'k': split_part(x, '=', 1), 'v': x[length(split_part(x, '=', 1)) + 2:]}))
       END AS params,
       a.max_auc, coalesce(a.evals, 0)::INTEGER AS evals, greatest(coalesce(s.n_starts, 0) - 1, 0)::INTEGER AS restarts
FROM paths p LEFT JOIN starts s USING (log_path) LEFT JOIN aucs a USING (log_path)
)
SELECT session, stage, trial, log_path, max_auc, params
FROM (SELECT *, row_number() OVER (PARTITION BY session, stage ORDER BY max_auc DESC, trial) AS r
      FROM ledger WHERE max_auc IS NOT NULL)
WHERE r = 1
