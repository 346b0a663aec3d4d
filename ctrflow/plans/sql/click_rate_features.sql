-- Clicks over labelled rows of all earlier days that have the same values; a day's own rows are excluded as a group.
WITH samples AS (
    SELECT 'train' AS split, * FROM sample_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM sample_test
),
rows AS (
    SELECT split, pt, sample_date, imp_id,
           CASE WHEN ctr_label = '1' THEN 1 WHEN ctr_label = '0' THEN 0 END AS click,
           nullif(pre_id, '') AS t, nullif(media_id, '') AS m, nullif(position, '') AS p,
           nullif(activityid, '') AS a, nullif(provider_id, '') AS v
    FROM samples
)
SELECT split, pt, sample_date, imp_id,
       CASE WHEN sample_date IS NOT NULL AND t IS NOT NULL THEN avg(click) OVER (PARTITION BY t ORDER BY sample_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) END AS ticket_stat_ctr,
       CASE WHEN sample_date IS NOT NULL AND m IS NOT NULL THEN avg(click) OVER (PARTITION BY m ORDER BY sample_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) END AS media_stat_ctr,
       CASE WHEN sample_date IS NOT NULL AND p IS NOT NULL THEN avg(click) OVER (PARTITION BY p ORDER BY sample_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) END AS position_stat_ctr,
       CASE WHEN sample_date IS NOT NULL AND a IS NOT NULL THEN avg(click) OVER (PARTITION BY a ORDER BY sample_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) END AS activity_stat_ctr,
       CASE WHEN sample_date IS NOT NULL AND v IS NOT NULL THEN avg(click) OVER (PARTITION BY v ORDER BY sample_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) END AS provider_stat_ctr,
       CASE WHEN sample_date IS NOT NULL AND t IS NOT NULL AND m IS NOT NULL THEN avg(click) OVER (PARTITION BY t, m ORDER BY sample_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) END AS ticket_media_stat_ctr,
       CASE WHEN sample_date IS NOT NULL AND t IS NOT NULL AND p IS NOT NULL THEN avg(click) OVER (PARTITION BY t, p ORDER BY sample_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) END AS ticket_position_stat_ctr,
       CASE WHEN sample_date IS NOT NULL AND t IS NOT NULL AND a IS NOT NULL THEN avg(click) OVER (PARTITION BY t, a ORDER BY sample_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) END AS ticket_activity_stat_ctr,
       CASE WHEN sample_date IS NOT NULL AND t IS NOT NULL AND v IS NOT NULL THEN avg(click) OVER (PARTITION BY t, v ORDER BY sample_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) END AS ticket_provider_stat_ctr
FROM rows
