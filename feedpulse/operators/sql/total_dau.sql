-- Distinct users active in the feed or as senders, per UTC day, R-8 to R-1 (R = 2025-03-03).
SELECT date, count(DISTINCT user_id) AS users
FROM (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id FROM feed_actions
    UNION ALL
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id FROM message_actions
) AS active
WHERE date BETWEEN DATE '2025-02-23' AND DATE '2025-03-02'
GROUP BY date
