-- Units of groups 1 and 2 by the change of their CTR from the pre-period to the test week, overall and per attribute.
WITH rows_in AS (
    SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) >= DATE '2025-02-24' AS in_test
    FROM feed_actions
    WHERE exp_group IN (1, 2) AND CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-17' AND DATE '2025-03-02'
), ctr AS (
    SELECT exp_group, user_id, in_test, count_if(action = 'view') AS views,
           CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS ctr
    FROM rows_in GROUP BY ALL
), units AS (
    SELECT p.exp_group, p.user_id, p.views, p.ctr AS pre_ctr, t.ctr AS test_ctr,
           CASE WHEN t.ctr > p.ctr THEN 'up' WHEN t.ctr < p.ctr THEN 'down' ELSE 'same' END AS response
    FROM ctr p JOIN ctr t USING (exp_group, user_id)
    WHERE NOT p.in_test AND t.in_test AND p.ctr IS NOT NULL AND t.ctr IS NOT NULL
), held AS (
    SELECT DISTINCT exp_group, user_id, 'total' AS dimension, NULL AS dimension_value FROM rows_in WHERE in_test
    UNION SELECT exp_group, user_id, 'os', os FROM rows_in WHERE in_test AND os IS NOT NULL
    UNION SELECT exp_group, user_id, 'gender', gender::VARCHAR FROM rows_in WHERE in_test AND gender IS NOT NULL
    UNION SELECT exp_group, user_id, 'age', age::VARCHAR FROM rows_in WHERE in_test AND age IS NOT NULL
    UNION SELECT exp_group, user_id, 'source', source FROM rows_in WHERE in_test AND source IS NOT NULL
), found AS (
    SELECT exp_group, response, dimension, dimension_value, count(*) AS units, avg(views) AS mean_pre_views,
           avg(pre_ctr) AS mean_pre_ctr, avg(test_ctr) AS mean_test_ctr
    FROM units JOIN held USING (exp_group, user_id) GROUP BY ALL
)
SELECT exp_group, response, dimension, dimension_value, units,
       units / sum(units) OVER (PARTITION BY exp_group, dimension, dimension_value) AS share, mean_pre_views, mean_pre_ctr, mean_test_ctr
FROM found
