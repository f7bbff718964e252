-- Distinct feed users over 2025-02-17..23 overall and per experiment group (null its own group).
WITH rows AS (
    SELECT * FROM feed_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-17' AND DATE '2025-02-23'
)
SELECT 'total' AS level, CAST(NULL AS INTEGER) AS exp_group, count(DISTINCT user_id) AS users FROM rows
UNION ALL
SELECT 'group', exp_group, count(DISTINCT user_id) FROM rows GROUP BY exp_group
