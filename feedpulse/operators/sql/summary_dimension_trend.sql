-- Views, likes, CTR per day and dimension value with change against seven days earlier.
WITH per_slice AS (
    SELECT event_date, dimension, dimension_value, sum(views) AS views, sum(likes) AS likes
    FROM (SELECT DISTINCT * FROM activity_summary) GROUP BY 1, 2, 3
)
SELECT a.event_date, a.dimension, a.dimension_value, CAST(a.views AS BIGINT) AS views, CAST(a.likes AS BIGINT) AS likes,
       CAST(a.likes AS DOUBLE) / nullif(a.views, 0) AS ctr,
       CAST(a.views - b.views AS DOUBLE) / nullif(b.views, 0) * 100 AS views_wow_pct
FROM per_slice a LEFT JOIN per_slice b
  ON b.event_date = a.event_date - INTERVAL 7 DAY AND b.dimension = a.dimension AND b.dimension_value = a.dimension_value
