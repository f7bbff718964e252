-- Feed DAU and pooled CTR per UTC day, R-8 to R-1, run date 2025-03-03.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date,
       count(DISTINCT user_id) AS dau,
       CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-23' AND DATE '2025-03-02'
GROUP BY 1
