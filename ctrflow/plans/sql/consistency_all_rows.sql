-- Served-versus-training consistency of every matched impression of every serving day.
-- Each side keeps, per key and day, the row smallest by its columns as text in table order
-- (NULL first); only '' is missing and NULL equals only NULL.
WITH o AS (
  SELECT *, pt AS _day, row_number() OVER (PARTITION BY imp_id, pt ORDER BY CAST(uid AS VARCHAR) ASC NULLS FIRST, CAST(pre_id AS VARCHAR) ASC NULLS FIRST, CAST(ticket_tag_1 AS VARCHAR) ASC NULLS FIRST, CAST(ticket_tag_2 AS VARCHAR) ASC NULLS FIRST, CAST(ticket_tag_3 AS VARCHAR) ASC NULLS FIRST, CAST(advertiser_id AS VARCHAR) ASC NULLS FIRST, CAST(account_type AS VARCHAR) ASC NULLS FIRST, CAST(agent_id AS VARCHAR) ASC NULLS FIRST, CAST(asset_id AS VARCHAR) ASC NULLS FIRST, CAST(source_type AS VARCHAR) ASC NULLS FIRST, CAST(log_time AS VARCHAR) ASC NULLS FIRST, CAST(media_id AS VARCHAR) ASC NULLS FIRST, CAST(media_class_id AS VARCHAR) ASC NULLS FIRST, CAST(media_child_class_id AS VARCHAR) ASC NULLS FIRST, CAST(provider_id AS VARCHAR) ASC NULLS FIRST, CAST(media_sys_type AS VARCHAR) ASC NULLS FIRST, CAST(position AS VARCHAR) ASC NULLS FIRST, CAST(position_entrance AS VARCHAR) ASC NULLS FIRST, CAST(activityid AS VARCHAR) ASC NULLS FIRST, CAST(activity_type AS VARCHAR) ASC NULLS FIRST, CAST(is_venue AS VARCHAR) ASC NULLS FIRST, CAST(is_automatic AS VARCHAR) ASC NULLS FIRST, CAST(spm AS VARCHAR) ASC NULLS FIRST, CAST(launch_control AS VARCHAR) ASC NULLS FIRST, CAST(ip_pre AS VARCHAR) ASC NULLS FIRST, CAST(appos AS VARCHAR) ASC NULLS FIRST, CAST(os_type AS VARCHAR) ASC NULLS FIRST, CAST(browser AS VARCHAR) ASC NULLS FIRST, CAST(device_type AS VARCHAR) ASC NULLS FIRST, CAST(device_brand AS VARCHAR) ASC NULLS FIRST, CAST(device_name AS VARCHAR) ASC NULLS FIRST, CAST(isp_domain AS VARCHAR) ASC NULLS FIRST, CAST(hw AS VARCHAR) ASC NULLS FIRST, CAST(imp_id AS VARCHAR) ASC NULLS FIRST, CAST(settle_type AS VARCHAR) ASC NULLS FIRST, CAST(province AS VARCHAR) ASC NULLS FIRST, CAST(city AS VARCHAR) ASC NULLS FIRST, CAST(hour AS VARCHAR) ASC NULLS FIRST, CAST(week AS VARCHAR) ASC NULLS FIRST, CAST(ticket_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(media_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(position_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(activity_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(ticket_media_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(ticket_position_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(ticket_activity_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(provider_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(ticket_provider_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(user_current_activity_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_day_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(pre_ctr AS VARCHAR) ASC NULLS FIRST, CAST(best_ticketid AS VARCHAR) ASC NULLS FIRST, CAST(user_day_ticket_repeat_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_day_activity_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_activity_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_day_last_activityid_if_same AS VARCHAR) ASC NULLS FIRST, CAST(user_day_last_pre_id_if_same AS VARCHAR) ASC NULLS FIRST, CAST(user_last_imp_if_click AS VARCHAR) ASC NULLS FIRST, CAST(user_activity_last_imp_if_click AS VARCHAR) ASC NULLS FIRST, CAST(user_activity_last_imp_interval_type AS VARCHAR) ASC NULLS FIRST, CAST(user_last_imp_interval_type AS VARCHAR) ASC NULLS FIRST, CAST(user_current_activity_ticket_repeat_rank AS VARCHAR) ASC NULLS FIRST, CAST(pt AS VARCHAR) ASC NULLS FIRST) AS _r
  FROM serve_log WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), f AS (
  SELECT *, strftime(try_strptime(pt, '%Y-%m-%d') - INTERVAL 1 DAY, '%Y%m%d') AS _day,
         row_number() OVER (PARTITION BY imp_id, strftime(try_strptime(pt, '%Y-%m-%d') - INTERVAL 1 DAY, '%Y%m%d')
                            ORDER BY CAST(ctr_label AS VARCHAR) ASC NULLS FIRST, CAST(imp_id AS VARCHAR) ASC NULLS FIRST, CAST(pre_id AS VARCHAR) ASC NULLS FIRST, CAST(ticket_tag_1 AS VARCHAR) ASC NULLS FIRST, CAST(ticket_tag_2 AS VARCHAR) ASC NULLS FIRST, CAST(ticket_tag_3 AS VARCHAR) ASC NULLS FIRST, CAST(advertiser_id AS VARCHAR) ASC NULLS FIRST, CAST(account_type AS VARCHAR) ASC NULLS FIRST, CAST(agent_id AS VARCHAR) ASC NULLS FIRST, CAST(asset_id AS VARCHAR) ASC NULLS FIRST, CAST(source_type AS VARCHAR) ASC NULLS FIRST, CAST(media_id AS VARCHAR) ASC NULLS FIRST, CAST(media_class_id AS VARCHAR) ASC NULLS FIRST, CAST(media_child_class_id AS VARCHAR) ASC NULLS FIRST, CAST(provider_id AS VARCHAR) ASC NULLS FIRST, CAST(position AS VARCHAR) ASC NULLS FIRST, CAST(media_sys_type AS VARCHAR) ASC NULLS FIRST, CAST(position_entrance AS VARCHAR) ASC NULLS FIRST, CAST(activityid AS VARCHAR) ASC NULLS FIRST, CAST(activity_type AS VARCHAR) ASC NULLS FIRST, CAST(is_venue AS VARCHAR) ASC NULLS FIRST, CAST(is_automatic AS VARCHAR) ASC NULLS FIRST, CAST(launch_control AS VARCHAR) ASC NULLS FIRST, CAST(ip_pre AS VARCHAR) ASC NULLS FIRST, CAST(appos AS VARCHAR) ASC NULLS FIRST, CAST(os_type AS VARCHAR) ASC NULLS FIRST, CAST(browser AS VARCHAR) ASC NULLS FIRST, CAST(device_type AS VARCHAR) ASC NULLS FIRST, CAST(device_brand AS VARCHAR) ASC NULLS FIRST, CAST(device_name AS VARCHAR) ASC NULLS FIRST, CAST(isp_domain AS VARCHAR) ASC NULLS FIRST, CAST(hw AS VARCHAR) ASC NULLS FIRST, CAST(province AS VARCHAR) ASC NULLS FIRST, CAST(city AS VARCHAR) ASC NULLS FIRST, CAST(hour AS VARCHAR) ASC NULLS FIRST, CAST(week AS VARCHAR) ASC NULLS FIRST, CAST(ticket_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(media_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(position_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(activity_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(ticket_media_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(ticket_position_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(ticket_activity_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(provider_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(ticket_provider_stat_ctr AS VARCHAR) ASC NULLS FIRST, CAST(user_current_activity_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_day_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_day_ticket_repeat_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_day_activity_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_activity_imp_rank AS VARCHAR) ASC NULLS FIRST, CAST(user_day_last_activityid_if_same AS VARCHAR) ASC NULLS FIRST, CAST(user_day_last_pre_id_if_same AS VARCHAR) ASC NULLS FIRST, CAST(user_last_imp_if_click AS VARCHAR) ASC NULLS FIRST, CAST(user_activity_last_imp_if_click AS VARCHAR) ASC NULLS FIRST, CAST(user_activity_last_imp_interval_type AS VARCHAR) ASC NULLS FIRST, CAST(user_last_imp_interval_type AS VARCHAR) ASC NULLS FIRST, CAST(user_current_activity_ticket_repeat_rank AS VARCHAR) ASC NULLS FIRST, CAST(sample_date AS VARCHAR) ASC NULLS FIRST, CAST(pt AS VARCHAR) ASC NULLS FIRST) AS _r
  FROM sample_test WHERE imp_id IS NOT NULL AND imp_id NOT IN ('', 'b')
), pairs AS (
  SELECT o._day, unnest([('pre_id', CAST(o.pre_id AS VARCHAR), CAST(f.pre_id AS VARCHAR)), ('ticket_tag_1', CAST(o.ticket_tag_1 AS VARCHAR), CAST(f.ticket_tag_1 AS VARCHAR)), ('ticket_tag_2', CAST(o.ticket_tag_2 AS VARCHAR), CAST(f.ticket_tag_2 AS VARCHAR)), ('ticket_tag_3', CAST(o.ticket_tag_3 AS VARCHAR), CAST(f.ticket_tag_3 AS VARCHAR)), ('advertiser_id', CAST(o.advertiser_id AS VARCHAR), CAST(f.advertiser_id AS VARCHAR)), ('account_type', CAST(o.account_type AS VARCHAR), CAST(f.account_type AS VARCHAR)), ('agent_id', CAST(o.agent_id AS VARCHAR), CAST(f.agent_id AS VARCHAR)), ('asset_id', CAST(o.asset_id AS VARCHAR), CAST(f.asset_id AS VARCHAR)), ('source_type', CAST(o.source_type AS VARCHAR), CAST(f.source_type AS VARCHAR)), ('media_id', CAST(o.media_id AS VARCHAR), CAST(f.media_id AS VARCHAR)), ('media_class_id', CAST(o.media_class_id AS VARCHAR), CAST(f.media_class_id AS VARCHAR)), ('media_child_class_id', CAST(o.media_child_class_id AS VARCHAR), CAST(f.media_child_class_id AS VARCHAR)), ('provider_id', CAST(o.provider_id AS VARCHAR), CAST(f.provider_id AS VARCHAR)), ('media_sys_type', CAST(o.media_sys_type AS VARCHAR), CAST(f.media_sys_type AS VARCHAR)), ('position', CAST(o.position AS VARCHAR), CAST(f.position AS VARCHAR)), ('position_entrance', CAST(o.position_entrance AS VARCHAR), CAST(f.position_entrance AS VARCHAR)), ('activityid', CAST(o.activityid AS VARCHAR), CAST(f.activityid AS VARCHAR)), ('activity_type', CAST(o.activity_type AS VARCHAR), CAST(f.activity_type AS VARCHAR)), ('is_venue', CAST(o.is_venue AS VARCHAR), CAST(f.is_venue AS VARCHAR)), ('is_automatic', CAST(o.is_automatic AS VARCHAR), CAST(f.is_automatic AS VARCHAR)), ('launch_control', CAST(o.launch_control AS VARCHAR), CAST(f.launch_control AS VARCHAR)), ('ip_pre', CAST(o.ip_pre AS VARCHAR), CAST(f.ip_pre AS VARCHAR)), ('appos', CAST(o.appos AS VARCHAR), CAST(f.appos AS VARCHAR)), ('os_type', CAST(o.os_type AS VARCHAR), CAST(f.os_type AS VARCHAR)), ('browser', CAST(o.browser AS VARCHAR), CAST(f.browser AS VARCHAR)), ('device_type', CAST(o.device_type AS VARCHAR), CAST(f.device_type AS VARCHAR)), ('device_brand', CAST(o.device_brand AS VARCHAR), CAST(f.device_brand AS VARCHAR)), ('device_name', CAST(o.device_name AS VARCHAR), CAST(f.device_name AS VARCHAR)), ('isp_domain', CAST(o.isp_domain AS VARCHAR), CAST(f.isp_domain AS VARCHAR)), ('hw', CAST(o.hw AS VARCHAR), CAST(f.hw AS VARCHAR)), ('imp_id', CAST(o.imp_id AS VARCHAR), CAST(f.imp_id AS VARCHAR)), ('province', CAST(o.province AS VARCHAR), CAST(f.province AS VARCHAR)), ('city', CAST(o.city AS VARCHAR), CAST(f.city AS VARCHAR)), ('hour', CAST(o.hour AS VARCHAR), CAST(f.hour AS VARCHAR)), ('week', CAST(o.week AS VARCHAR), CAST(f.week AS VARCHAR)), ('ticket_stat_ctr', CAST(o.ticket_stat_ctr AS VARCHAR), CAST(f.ticket_stat_ctr AS VARCHAR)), ('media_stat_ctr', CAST(o.media_stat_ctr AS VARCHAR), CAST(f.media_stat_ctr AS VARCHAR)), ('position_stat_ctr', CAST(o.position_stat_ctr AS VARCHAR), CAST(f.position_stat_ctr AS VARCHAR)), ('activity_stat_ctr', CAST(o.activity_stat_ctr AS VARCHAR), CAST(f.activity_stat_ctr AS VARCHAR)), ('ticket_media_stat_ctr', CAST(o.ticket_media_stat_ctr AS VARCHAR), CAST(f.ticket_media_stat_ctr AS VARCHAR)), ('ticket_position_stat_ctr', CAST(o.ticket_position_stat_ctr AS VARCHAR), CAST(f.ticket_position_stat_ctr AS VARCHAR)), ('ticket_activity_stat_ctr', CAST(o.ticket_activity_stat_ctr AS VARCHAR), CAST(f.ticket_activity_stat_ctr AS VARCHAR)), ('provider_stat_ctr', CAST(o.provider_stat_ctr AS VARCHAR), CAST(f.provider_stat_ctr AS VARCHAR)), ('ticket_provider_stat_ctr', CAST(o.ticket_provider_stat_ctr AS VARCHAR), CAST(f.ticket_provider_stat_ctr AS VARCHAR)), ('user_current_activity_imp_rank', CAST(o.user_current_activity_imp_rank AS VARCHAR), CAST(f.user_current_activity_imp_rank AS VARCHAR)), ('user_day_imp_rank', CAST(o.user_day_imp_rank AS VARCHAR), CAST(f.user_day_imp_rank AS VARCHAR)), ('user_day_ticket_repeat_rank', CAST(o.user_day_ticket_repeat_rank AS VARCHAR), CAST(f.user_day_ticket_repeat_rank AS VARCHAR)), ('user_day_activity_imp_rank', CAST(o.user_day_activity_imp_rank AS VARCHAR), CAST(f.user_day_activity_imp_rank AS VARCHAR)), ('user_imp_rank', CAST(o.user_imp_rank AS VARCHAR), CAST(f.user_imp_rank AS VARCHAR)), ('user_activity_imp_rank', CAST(o.user_activity_imp_rank AS VARCHAR), CAST(f.user_activity_imp_rank AS VARCHAR)), ('user_day_last_activityid_if_same', CAST(o.user_day_last_activityid_if_same AS VARCHAR), CAST(f.user_day_last_activityid_if_same AS VARCHAR)), ('user_day_last_pre_id_if_same', CAST(o.user_day_last_pre_id_if_same AS VARCHAR), CAST(f.user_day_last_pre_id_if_same AS VARCHAR)), ('user_last_imp_if_click', CAST(o.user_last_imp_if_click AS VARCHAR), CAST(f.user_last_imp_if_click AS VARCHAR)), ('user_activity_last_imp_if_click', CAST(o.user_activity_last_imp_if_click AS VARCHAR), CAST(f.user_activity_last_imp_if_click AS VARCHAR)), ('user_activity_last_imp_interval_type', CAST(o.user_activity_last_imp_interval_type AS VARCHAR), CAST(f.user_activity_last_imp_interval_type AS VARCHAR)), ('user_last_imp_interval_type', CAST(o.user_last_imp_interval_type AS VARCHAR), CAST(f.user_last_imp_interval_type AS VARCHAR)), ('user_current_activity_ticket_repeat_rank', CAST(o.user_current_activity_ticket_repeat_rank AS VARCHAR), CAST(f.user_current_activity_ticket_repeat_rank AS VARCHAR)), ('pt', CAST(o.pt AS VARCHAR), CAST(f.pt AS VARCHAR))]) AS v
  FROM o JOIN f ON o.imp_id = f.imp_id AND o._day = f._day AND o._r = 1 AND f._r = 1
), flags AS (
  SELECT _day, v[1] AS column_name, coalesce(v[2] = '', false) AS a, coalesce(v[3] = '', false) AS b,
         v[2] IS NOT DISTINCT FROM v[3] AS same
  FROM pairs
), counts AS (
  SELECT _day, column_name, count(*) AS n,
         count(*) FILTER (WHERE a) AS k0, count(*) FILTER (WHERE b) AS k1, count(*) FILTER (WHERE a AND b) AS k2,
         count(*) FILTER (WHERE a AND NOT b) AS k3, count(*) FILTER (WHERE NOT a AND b) AS k4,
         count(*) FILTER (WHERE NOT a AND NOT b AND NOT same) AS k5
  FROM flags GROUP BY ALL
)
SELECT _day AS check_date, column_name, n AS sample_cnt,
       ((200000 * k0 + n) // (2 * n)) / 100000.0 AS online_is_null,
       ((200000 * k1 + n) // (2 * n)) / 100000.0 AS offline_is_null,
       ((200000 * k2 + n) // (2 * n)) / 100000.0 AS online_offline_is_null,
       ((200000 * k3 + n) // (2 * n)) / 100000.0 AS online_is_null_offline_not_null,
       ((200000 * k4 + n) // (2 * n)) / 100000.0 AS online_not_null_offline_is_null,
       ((200000 * k5 + n) // (2 * n)) / 100000.0 AS online_not_equal_offline
FROM counts
