-- Band rows of the metrics whose last bucket alerts.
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
), raw AS (
    SELECT *,
        CASE WHEN count(value) OVER prev = 6 THEN avg(value) OVER prev + 3 * stddev_samp(value) OVER prev END AS raw_upper,
        CASE WHEN count(value) OVER prev = 6 THEN avg(value) OVER prev - 3 * stddev_samp(value) OVER prev END AS raw_lower
    FROM series
    WINDOW prev AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
), bands AS (
    SELECT metric, ts, value,
           avg(raw_upper) OVER sm AS upper, avg(raw_lower) OVER sm AS lower
    FROM raw
    WINDOW sm AS (PARTITION BY metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING)
), latest AS (
    SELECT metric, CASE WHEN value < lower OR value > upper THEN 1 ELSE 0 END AS is_alert
    FROM bands WHERE (metric, ts) IN (SELECT metric, max(ts) FROM bands GROUP BY metric)
)
SELECT metric, ts, strftime(ts, '%H:%M') AS hm, value, upper, lower
FROM bands WHERE metric IN (SELECT metric FROM latest WHERE is_alert = 1)
