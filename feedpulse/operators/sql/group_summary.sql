-- Units, mean user CTR and pooled CTR per group 1 and 2 in the pre (02-17..23) and test (02-24..03-02) weeks.
WITH units AS (
    SELECT CASE WHEN CAST(time AT TIME ZONE 'UTC' AS DATE) <= DATE '2025-02-23' THEN 'pre' ELSE 'test' END AS period,
           exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-17' AND DATE '2025-03-02' AND exp_group IN (1, 2)
    GROUP BY 1, 2, 3
)
SELECT period, exp_group, count(*) AS users, avg(CAST(likes AS DOUBLE) / nullif(views, 0)) AS mean_ctr,
       CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS pooled_ctr
FROM units GROUP BY 1, 2
