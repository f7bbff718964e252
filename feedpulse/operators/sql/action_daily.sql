-- Feed events per UTC day and stored action value, R-8 to R-1 (R = 2025-03-03).
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, action, count(*) AS events
FROM feed_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-23' AND DATE '2025-03-02'
GROUP BY 1, 2
