-- Load history of the summary table per calendar date.
WITH per_slice AS (
    SELECT event_date, dimension, dimension_value, count(*) AS copies,
           count(DISTINCT (views, likes, messages_received, messages_sent, users_received, users_sent)) AS versions
    FROM activity_summary GROUP BY 1, 2, 3
), per_date AS (
    SELECT event_date, sum(copies) AS rows, count(*) AS slices, count_if(copies > 1) AS repeated_slices,
           count_if(versions > 1) AS conflicting_slices, count(DISTINCT dimension) AS dimensions
    FROM per_slice GROUP BY event_date
), calendar AS (
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS event_date
    FROM activity_summary
)
SELECT c.event_date, CAST(coalesce(rows, 0) AS BIGINT) AS rows, CAST(coalesce(slices, 0) AS BIGINT) AS slices,
       CAST(coalesce(repeated_slices, 0) AS BIGINT) AS repeated_slices,
       CAST(coalesce(conflicting_slices, 0) AS BIGINT) AS conflicting_slices,
       CAST(coalesce(dimensions, 0) AS BIGINT) AS dimensions, rows IS NULL AS missing
FROM calendar c LEFT JOIN per_date p ON p.event_date = c.event_date
