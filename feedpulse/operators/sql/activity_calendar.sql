-- Active feed days per (user, source) with streaks and pauses, found as runs of consecutive dates.
WITH active AS (
    SELECT DISTINCT user_id, source, CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM feed_actions
), runs AS (
    SELECT *, d - lag(d) OVER w - 1 AS pause, d - CAST(row_number() OVER w AS INTEGER) AS run
    FROM active WINDOW w AS (PARTITION BY user_id, source ORDER BY d)
), lengths AS (
    SELECT user_id, source, run, count(*) AS streak, max(pause) AS pause, list(d) AS days FROM runs GROUP BY ALL
)
SELECT user_id, source, min(list_min(days)) AS first_date, max(list_max(days)) AS last_date, sum(streak) AS active_days,
       max(streak) AS longest_streak, coalesce(max(pause), 0) AS longest_pause, list_sort(flatten(list(days))) AS days
FROM lengths GROUP BY user_id, source
