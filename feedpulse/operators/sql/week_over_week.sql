-- Seven headline metrics on R-1 against R-8 (R = 2025-03-03) with percentage change.
WITH f AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id, action FROM feed_actions
), m AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id, reciever_id FROM message_actions
), per_day AS (
    SELECT d.date,
        (SELECT count(DISTINCT user_id) FROM (SELECT user_id FROM f WHERE f.date = d.date
                                              UNION ALL SELECT user_id FROM m WHERE m.date = d.date)) AS total_dau,
        (SELECT count(DISTINCT user_id) FROM f WHERE f.date = d.date) AS feed_dau,
        (SELECT CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) FROM f WHERE f.date = d.date) AS ctr,
        (SELECT count(*) FROM f WHERE f.date = d.date AND action = 'like') AS likes,
        (SELECT count(*) FROM f WHERE f.date = d.date AND action = 'view') AS views,
        (SELECT count(*) FROM (SELECT DISTINCT user_id FROM f WHERE f.date = d.date
                               INTERSECT SELECT DISTINCT user_id FROM m WHERE m.date = d.date)) AS overlap_dau,
        (SELECT count(reciever_id) FROM m WHERE m.date = d.date) AS messages,
        (SELECT count(*) FROM m WHERE m.date = d.date) AS message_rows
    FROM (VALUES (DATE '2025-03-02'), (DATE '2025-02-23')) AS d(date)
), long AS (
    SELECT date, 'total_dau' AS metric, CAST(nullif(total_dau, 0) AS DOUBLE) AS value FROM per_day
    UNION ALL SELECT date, 'feed_dau', CAST(nullif(feed_dau, 0) AS DOUBLE) FROM per_day
    UNION ALL SELECT date, 'ctr', ctr FROM per_day
    UNION ALL SELECT date, 'likes', CAST(nullif(likes, 0) AS DOUBLE) FROM per_day
    UNION ALL SELECT date, 'views', CAST(nullif(views, 0) AS DOUBLE) FROM per_day
    UNION ALL SELECT date, 'overlap_dau', CAST(nullif(overlap_dau, 0) AS DOUBLE) FROM per_day
    UNION ALL SELECT date, 'messages', CASE WHEN message_rows > 0 THEN CAST(messages AS DOUBLE) END FROM per_day
), wide AS (
    SELECT metric,
           max(value) FILTER (WHERE date = DATE '2025-03-02') AS value,
           max(value) FILTER (WHERE date = DATE '2025-02-23') AS week_ago
    FROM long GROUP BY metric
)
SELECT metric, value, week_ago,
       round_even((value - week_ago) / nullif(week_ago, 0) * 100, 2) AS change_pct
FROM wide
