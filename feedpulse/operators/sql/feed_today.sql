-- Today's feed (2025-03-02 00:00 to the 15:15 bucket start) per bucket and in total.
WITH rows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts FROM feed_actions
    WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '2025-03-02 00:00:00'
      AND time AT TIME ZONE 'UTC' < TIMESTAMP '2025-03-02 15:15:00'
)
SELECT 'bucket' AS level, ts, strftime(ts, '%H:%M') AS hm, count(DISTINCT user_id) AS users,
       count_if(action = 'view') AS views, count_if(action = 'like') AS likes,
       CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS ctr
FROM rows GROUP BY ts
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT user_id), count_if(action = 'view'), count_if(action = 'like'),
       CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0)
FROM rows
