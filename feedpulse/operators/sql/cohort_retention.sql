-- Cohort first seen on R-7 (R = 2025-03-03): distinct active users per day before R and source.
WITH first_seen AS (
    SELECT user_id, source, CAST(min(time) AT TIME ZONE 'UTC' AS DATE) AS first_date
    FROM feed_actions GROUP BY user_id, source
), cohort AS (
    SELECT user_id, source FROM first_seen WHERE first_date = DATE '2025-02-24'
), activity AS (
    SELECT DISTINCT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date FROM feed_actions
)
SELECT a.date, c.source, count(DISTINCT c.user_id) AS total_users
FROM cohort c JOIN activity a ON a.user_id = c.user_id
WHERE a.date < DATE '2025-03-03'
GROUP BY a.date, c.source
