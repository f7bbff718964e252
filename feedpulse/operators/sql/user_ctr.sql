-- Likes, views and CTR per (exp_group, user) for groups 1 and 2 over 2025-02-24..2025-03-02.
SELECT exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
       CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND exp_group IN (1, 2)
GROUP BY 1, 2
