-- Causal verdicts per OS segment, metric and bucket over all history.
WITH f AS (
    SELECT os, time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts, count(DISTINCT user_id) AS users_feed,
           count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM feed_actions WHERE os IS NOT NULL
    GROUP BY 1, 2
), m AS (
    SELECT os, time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts, count(DISTINCT user_id) AS users_messager,
           count(reciever_id) AS messages
    FROM message_actions WHERE os IS NOT NULL
    GROUP BY 1, 2
), series AS (
    SELECT os, 'users_feed' AS metric, ts, CAST(users_feed AS DOUBLE) AS value FROM f
    UNION ALL SELECT os, 'views', ts, CAST(views AS DOUBLE) FROM f
    UNION ALL SELECT os, 'likes', ts, CAST(likes AS DOUBLE) FROM f
    UNION ALL SELECT os, 'ctr', ts, CAST(likes AS DOUBLE) / nullif(views, 0) FROM f
    UNION ALL SELECT os, 'users_messager', ts, CAST(users_messager AS DOUBLE) FROM m
    UNION ALL SELECT os, 'messages', ts, CAST(messages AS DOUBLE) FROM m
), raw AS (
    SELECT *,
        CASE WHEN count(value) OVER prev = 6 THEN avg(value) OVER prev + 3 * stddev_samp(value) OVER prev END AS raw_upper,
        CASE WHEN count(value) OVER prev = 6 THEN avg(value) OVER prev - 3 * stddev_samp(value) OVER prev END AS raw_lower
    FROM series
    WINDOW prev AS (PARTITION BY os, metric ORDER BY ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
), bands AS (
    SELECT os, metric, ts, value,
           avg(raw_upper) OVER sm AS upper, avg(raw_lower) OVER sm AS lower
    FROM raw
    WINDOW sm AS (PARTITION BY os, metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT os, metric, ts, value, upper, lower, CASE WHEN value < lower OR value > upper THEN 1 ELSE 0 END AS is_alert FROM bands
