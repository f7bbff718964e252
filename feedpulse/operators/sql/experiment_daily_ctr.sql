-- Users, likes, views and CTR per UTC date and non-null group, 2025-02-17..2025-03-02.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, exp_group, count(DISTINCT user_id) AS users,
       count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
       CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-17' AND DATE '2025-03-02' AND exp_group IS NOT NULL
GROUP BY 1, 2
