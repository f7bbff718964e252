-- Every 15-minute bucket from 2025-03-01 00:00 to 2025-03-02 15:00 with feed metrics, empty ones zero.
WITH grid AS (
    SELECT unnest(generate_series(TIMESTAMP '2025-03-01 00:00:00', TIMESTAMP '2025-03-02 15:00:00', INTERVAL 15 MINUTE)) AS ts
), b AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS ts, count(DISTINCT user_id) AS users_feed,
           count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM feed_actions
    WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '2025-03-01 00:00:00'
      AND time AT TIME ZONE 'UTC' < TIMESTAMP '2025-03-02 15:15:00'
    GROUP BY 1
)
SELECT g.ts, CAST(g.ts AS DATE) AS date, strftime(g.ts, '%H:%M') AS hm,
       coalesce(users_feed, 0) AS users_feed, coalesce(views, 0) AS views, coalesce(likes, 0) AS likes,
       CAST(likes AS DOUBLE) / nullif(views, 0) AS ctr
FROM grid g LEFT JOIN b ON b.ts = g.ts
