-- Linearized likes (likes - control pooled CTR * views) for pairs (1, 2) and (0, 3) in the test week.
WITH units AS (
    SELECT exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND exp_group IN (0, 1, 2, 3)
    GROUP BY 1, 2
), pairs AS (
    SELECT * FROM (VALUES (1, 2), (0, 3)) AS p(control_group, treatment_group)
), c AS (
    SELECT p.control_group, p.treatment_group, CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS c
    FROM pairs p JOIN units u ON u.exp_group = p.control_group GROUP BY 1, 2
)
SELECT p.control_group, p.treatment_group, u.exp_group, u.user_id, u.likes, u.views, u.likes - c.c * u.views AS linearized_likes
FROM pairs p JOIN units u ON u.exp_group IN (p.control_group, p.treatment_group)
LEFT JOIN c ON c.control_group = p.control_group AND c.treatment_group = p.treatment_group
