-- Causal verdict for every quarter of an hour, platform and metric of 2025-02-03..2025-03-02, silent ones as zero.
WITH grid AS (
    SELECT segment, ts FROM (SELECT unnest(['android', 'ios', 'other']) AS segment),
           (SELECT unnest(generate_series(TIMESTAMP '2025-02-03', TIMESTAMP '2025-03-02 23:45:00', INTERVAL 15 MINUTE)) AS ts)
), f AS (
    SELECT CASE WHEN lower(trim(os, E' \t\r\n')) IN ('android', 'ios') THEN lower(trim(os, E' \t\r\n')) ELSE 'other' END AS segment,
           time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts, count(DISTINCT user_id) AS users,
           count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM feed_actions GROUP BY ALL
), m AS (
    SELECT CASE WHEN lower(trim(os, E' \t\r\n')) IN ('android', 'ios') THEN lower(trim(os, E' \t\r\n')) ELSE 'other' END AS segment,
           time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts, count(DISTINCT user_id) AS users, count(reciever_id) AS messages
    FROM message_actions GROUP BY ALL
), gf AS (
    SELECT * FROM grid LEFT JOIN f USING (segment, ts)
), gm AS (
    SELECT * FROM grid LEFT JOIN m USING (segment, ts)
), series AS (
    SELECT segment, 'users_feed' AS metric, ts, CAST(coalesce(users, 0) AS DOUBLE) AS value, users IS NULL AS silent FROM gf
    UNION ALL SELECT segment, 'views', ts, coalesce(views, 0), users IS NULL FROM gf
    UNION ALL SELECT segment, 'likes', ts, coalesce(likes, 0), users IS NULL FROM gf
    UNION ALL SELECT segment, 'ctr', ts, CAST(likes AS DOUBLE) / nullif(views, 0), users IS NULL FROM gf
    UNION ALL SELECT segment, 'users_messager', ts, coalesce(users, 0), users IS NULL FROM gm
    UNION ALL SELECT segment, 'messages', ts, coalesce(messages, 0), users IS NULL FROM gm
), raw AS (
    SELECT *,
        CASE WHEN count(value) OVER prev = 6 THEN avg(value) OVER prev + 3 * stddev_samp(value) OVER prev END AS raw_upper,
        CASE WHEN count(value) OVER prev = 6 THEN avg(value) OVER prev - 3 * stddev_samp(value) OVER prev END AS raw_lower
    FROM series
    WINDOW prev AS (PARTITION BY segment, metric ORDER BY ts ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
), bands AS (
    SELECT segment, metric, ts, value, silent, avg(raw_upper) OVER sm AS upper, avg(raw_lower) OVER sm AS lower
    FROM raw
    WINDOW sm AS (PARTITION BY segment, metric ORDER BY ts ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
)
SELECT segment, metric, ts, value, upper, lower, silent, CASE WHEN value < lower OR value > upper THEN 1 ELSE 0 END AS is_alert FROM bands
