-- Users with a feed row and a sent message on the same UTC day, R-8 to R-1 (R = 2025-03-03).
WITH f AS (
    SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id FROM feed_actions
), m AS (
    SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id FROM message_actions
)
SELECT f.date, count(*) AS dau
FROM f JOIN m ON f.date = m.date AND f.user_id = m.user_id
WHERE f.date BETWEEN DATE '2025-02-23' AND DATE '2025-03-02'
GROUP BY f.date
