-- Visits (pauses of at most 30 minutes) of 2025-02-03..2025-03-02 by the date of their first action.
WITH acts AS (
    SELECT user_id, time AT TIME ZONE 'UTC' AS t, 1 AS feed FROM feed_actions
    UNION ALL SELECT user_id, time AT TIME ZONE 'UTC', 0 FROM message_actions
), steps AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 30 MINUTE, true) AS begins
    FROM acts WHERE t >= TIMESTAMP '2025-02-03' AND t < TIMESTAMP '2025-03-03'
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS visit FROM steps
), visits AS (
    SELECT user_id, min(t) AS s, max(t) AS e, min(feed) <> max(feed) AS both_logs FROM numbered GROUP BY user_id, visit
)
SELECT CAST(s AS DATE) AS date, count(DISTINCT user_id) AS users, count(*) AS visits,
       avg(epoch_us(e) - epoch_us(s)) / 60e6 AS mean_minutes, avg(both_logs::INT) AS both_share
FROM visits GROUP BY 1
