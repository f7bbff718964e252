-- Every (first_date, source) cohort by days since first visit, with cohort size and share.
WITH cohorts AS (
    SELECT user_id, source, CAST(min(time) AT TIME ZONE 'UTC' AS DATE) AS first_date FROM feed_actions GROUP BY 1, 2
), days AS (
    SELECT DISTINCT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date FROM feed_actions
), counts AS (
    SELECT c.first_date AS cohort_date, c.source, CAST(d.date - c.first_date AS INTEGER) AS day_number, count(*) AS users
    FROM cohorts c JOIN days d ON d.user_id = c.user_id AND d.date >= c.first_date
    GROUP BY 1, 2, 3
)
SELECT cohort_date, source, day_number, users,
       max(users) FILTER (WHERE day_number = 0) OVER (PARTITION BY cohort_date, source) AS cohort_size,
       CAST(users AS DOUBLE) / max(users) FILTER (WHERE day_number = 0) OVER (PARTITION BY cohort_date, source) AS retention
FROM counts
