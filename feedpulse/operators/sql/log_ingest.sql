-- Distinct rows of both logs with unified spellings; wrong clocks and unknown actions are marked.
WITH f AS (
    SELECT DISTINCT * REPLACE (
        CASE translate(trim(action, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'view' THEN 'view' WHEN 'like' THEN 'like' ELSE action END AS action,
        CASE translate(trim(os, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE os END AS os)
    FROM feed_actions
), m AS (
    SELECT DISTINCT * REPLACE (
        CASE translate(trim(os, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE os END AS os)
    FROM message_actions
), both_logs AS (
    SELECT 'feed' AS log, user_id, time AT TIME ZONE 'UTC' AS time, action, NULL::BIGINT AS reciever_id, exp_group, source, age, gender, os FROM f
    UNION ALL
    SELECT 'message', user_id, time AT TIME ZONE 'UTC', NULL, reciever_id, NULL, NULL, age, gender, os FROM m
)
SELECT log, CAST(time AS DATE) AS date, user_id, time, action, reciever_id, exp_group, source, age, gender, os,
       NOT (time >= TIMESTAMP '2025-02-03' AND time < TIMESTAMP '2025-03-03') OR (log = 'feed' AND action NOT IN ('view', 'like')) AS quarantined
FROM both_logs
