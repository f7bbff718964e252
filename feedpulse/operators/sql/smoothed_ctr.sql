-- Smoothed CTR (alpha 5, own-group pooled CTR) per unit of groups 1 and 2 in the test week.
WITH units AS (
    SELECT exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND exp_group IN (1, 2)
    GROUP BY 1, 2
), g AS (
    SELECT exp_group, CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS g FROM units GROUP BY 1
)
SELECT u.exp_group, u.user_id, u.likes, u.views, (u.likes + 5 * g.g) / (u.views + 5) AS smoothed_ctr
FROM units u JOIN g USING (exp_group)
