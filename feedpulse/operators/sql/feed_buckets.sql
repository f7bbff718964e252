-- Feed metrics per closed 15-minute bucket from 2025-03-01 00:00 to 2025-03-02 15:15 (now 15:20).
SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts,
       CAST(time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS DATE) AS date,
       strftime(time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC'), '%H:%M') AS hm,
       count(DISTINCT user_id) AS users_feed,
       count_if(action = 'view') AS views, count_if(action = 'like') AS likes,
       CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '2025-03-01 00:00:00'
  AND time AT TIME ZONE 'UTC' < TIMESTAMP '2025-03-02 15:15:00'
GROUP BY 1
