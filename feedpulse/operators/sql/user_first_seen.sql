-- First feed day and time per (user_id, source) over all history.
SELECT user_id, source,
       CAST(min(time) AT TIME ZONE 'UTC' AS DATE) AS first_date,
       min(time) AT TIME ZONE 'UTC' AS first_time
FROM feed_actions
GROUP BY user_id, source
