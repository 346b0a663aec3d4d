-- Every impression once, with what its user had seen and clicked before it.
WITH logged AS (
    SELECT imp_id, uid, log_time, activityid, pre_id,
           row_number() OVER (PARTITION BY imp_id ORDER BY log_time, uid NULLS FIRST, activityid NULLS FIRST, pre_id NULLS FIRST) AS copy
    FROM serve_log
    WHERE imp_id NOT IN ('', 'b')
),
clicks AS (
    SELECT imp_id FROM sample_train WHERE ctr_label = '1'
    UNION
    SELECT imp_id FROM sample_test WHERE ctr_label = '1'
),
impressions AS (
    SELECT *, log_time::DATE AS day,
           CASE WHEN imp_id IN (SELECT imp_id FROM clicks WHERE imp_id IS NOT NULL) THEN 1 ELSE 0 END AS clicked,
           coalesce(uid NOT IN ('', '00000000-0000-0000-0000-000000000000'), false) AS known
    FROM logged WHERE copy = 1
)
SELECT imp_id, uid,
       CASE WHEN known THEN row_number() OVER everything END AS user_imp_rank,
       CASE WHEN known THEN row_number() OVER activity END AS user_activity_imp_rank,
       CASE WHEN known THEN row_number() OVER today END AS user_day_imp_rank,
       CASE WHEN known THEN row_number() OVER today_activity END AS user_day_activity_imp_rank,
       CASE WHEN known THEN row_number() OVER today_ticket END AS user_day_ticket_repeat_rank,
       CASE WHEN NOT known THEN NULL WHEN row_number() OVER today = 1 THEN -1
            WHEN activityid IS NOT DISTINCT FROM lag(activityid) OVER today THEN 1 ELSE 0 END AS user_day_last_activityid_if_same,
       CASE WHEN NOT known THEN NULL WHEN row_number() OVER today = 1 THEN -1
            WHEN pre_id IS NOT DISTINCT FROM lag(pre_id) OVER today THEN 1 ELSE 0 END AS user_day_last_pre_id_if_same,
       CASE WHEN known THEN lag(clicked, 1, -1) OVER everything END AS user_last_imp_if_click,
       CASE WHEN known THEN lag(clicked, 1, -1) OVER activity END AS user_activity_last_imp_if_click
FROM impressions
WINDOW everything AS (PARTITION BY uid ORDER BY log_time, imp_id),
       activity AS (PARTITION BY uid, activityid ORDER BY log_time, imp_id),
       today AS (PARTITION BY uid, day ORDER BY log_time, imp_id),
       today_activity AS (PARTITION BY uid, day, activityid ORDER BY log_time, imp_id),
       today_ticket AS (PARTITION BY uid, day, pre_id ORDER BY log_time, imp_id)
