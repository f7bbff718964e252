-- Seven-day chart series (R-7 to R-1, R = 2025-03-03) as (panel, series, date, value).
WITH f AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id, action, source, time FROM feed_actions
), m AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id, reciever_id FROM message_actions
), days AS (
    SELECT * FROM f WHERE date BETWEEN DATE '2025-02-24' AND DATE '2025-03-02'
), mdays AS (
    SELECT * FROM m WHERE date BETWEEN DATE '2025-02-24' AND DATE '2025-03-02'
), first_seen AS (
    SELECT user_id, source, CAST(min(time) AT TIME ZONE 'UTC' AS DATE) AS first_date FROM f GROUP BY user_id, source
), cohort AS (
    SELECT user_id, source FROM first_seen WHERE first_date = DATE '2025-02-24'
)
SELECT 'total_dau' AS panel, 'users' AS series, date, CAST(count(DISTINCT user_id) AS DOUBLE) AS value
FROM (SELECT date, user_id FROM days UNION ALL SELECT date, user_id FROM mdays) GROUP BY date
UNION ALL
SELECT 'feed_dau', 'dau', date, CAST(count(DISTINCT user_id) AS DOUBLE) FROM days GROUP BY date
UNION ALL
SELECT 'ctr', 'ctr', date, CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) FROM days GROUP BY date
UNION ALL
SELECT 'actions', action, date, CAST(count(*) AS DOUBLE) FROM days GROUP BY date, action
UNION ALL
SELECT 'retention', c.source, d.date, CAST(count(DISTINCT c.user_id) AS DOUBLE)
FROM cohort c JOIN (SELECT DISTINCT user_id, date FROM days) d ON d.user_id = c.user_id GROUP BY d.date, c.source
UNION ALL
SELECT 'overlap_dau', 'dau', date, CAST(count(*) AS DOUBLE)
FROM (SELECT DISTINCT date, user_id FROM days INTERSECT SELECT DISTINCT date, user_id FROM mdays) GROUP BY date
UNION ALL
SELECT 'avg_messages', 'avg_messages', date,
       round_even(CAST(count(reciever_id) AS DOUBLE) / count(DISTINCT user_id), 2)
FROM mdays GROUP BY date
