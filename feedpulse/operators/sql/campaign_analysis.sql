-- Campaign cohorts (first seen 2025-02-17..19) against other cohorts of 2025-02-04..23, per source.
WITH first_seen AS (
    SELECT user_id, source, CAST(min(time) AT TIME ZONE 'UTC' AS DATE) AS first_date FROM feed_actions GROUP BY 1, 2
), units AS (
    SELECT *, CASE WHEN first_date BETWEEN DATE '2025-02-17' AND DATE '2025-02-19' THEN 'campaign' ELSE 'other' END AS kind
    FROM first_seen WHERE first_date BETWEEN DATE '2025-02-04' AND DATE '2025-02-23'
), daily AS (
    SELECT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date,
           count_if(action = 'view') AS views, count_if(action = 'like') AS likes
    FROM feed_actions GROUP BY 1, 2
), per_unit AS (
    SELECT u.kind, u.source, u.user_id,
           max(CASE WHEN d.date = u.first_date + 1 THEN 1 ELSE 0 END) AS d1,
           max(CASE WHEN d.date = u.first_date + 7 THEN 1 ELSE 0 END) AS d7,
           sum(CASE WHEN d.date BETWEEN u.first_date AND u.first_date + 6 THEN d.views ELSE 0 END) AS views,
           sum(CASE WHEN d.date BETWEEN u.first_date AND u.first_date + 6 THEN d.likes ELSE 0 END) AS likes
    FROM units u LEFT JOIN daily d ON d.user_id = u.user_id
    GROUP BY 1, 2, 3
)
SELECT kind, source, count(*) AS users, sum(d1) / count(*) AS retained_d1, sum(d7) / count(*) AS retained_d7,
       CAST(sum(views) AS DOUBLE) / count(*) AS views_per_user, CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS ctr
FROM per_unit GROUP BY 1, 2
