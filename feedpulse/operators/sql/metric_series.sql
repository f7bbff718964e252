-- The six bucket metrics in long form for the window 2025-03-01 00:00 to 2025-03-02 15:15.
WITH f AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts, count(DISTINCT user_id) AS users_feed,
           count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM feed_actions WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '2025-03-01 00:00:00' AND time AT TIME ZONE 'UTC' < TIMESTAMP '2025-03-02 15:15:00'
    GROUP BY 1
), m AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts, count(DISTINCT user_id) AS users_messager,
           count(reciever_id) AS messages
    FROM message_actions WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '2025-03-01 00:00:00' AND time AT TIME ZONE 'UTC' < TIMESTAMP '2025-03-02 15:15:00'
    GROUP BY 1
), series AS (
    SELECT 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM f
    UNION ALL SELECT 'views', ts, CAST(views AS DOUBLE) FROM f
    UNION ALL SELECT 'likes', ts, CAST(likes AS DOUBLE) FROM f
    UNION ALL SELECT 'ctr', ts, CAST(likes AS DOUBLE) / nullif(views, 0) FROM f
    UNION ALL SELECT 'users_messager', ts, CAST(users_messager AS DOUBLE) FROM m
    UNION ALL SELECT 'messages', ts, CAST(messages AS DOUBLE) FROM m
)
SELECT metric, ts, value FROM series
