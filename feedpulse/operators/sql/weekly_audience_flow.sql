-- New, retained, returned and lost users of every week before 2025-03-03.
WITH weeks AS (
    SELECT DISTINCT user_id, date_trunc('week', time AT TIME ZONE 'UTC')::DATE AS w
    FROM (SELECT user_id, time FROM feed_actions UNION ALL SELECT user_id, time FROM message_actions)
    WHERE time AT TIME ZONE 'UTC' < TIMESTAMP '2025-03-03'
), firsts AS (
    SELECT user_id, min(w) AS first_week FROM weeks GROUP BY user_id
), calendar AS (
    SELECT unnest(generate_series((SELECT min(w) FROM weeks), DATE '2025-02-24', INTERVAL 7 DAY))::DATE AS w
)
SELECT c.w AS week_start,
       (SELECT count(*) FROM weeks a WHERE a.w = c.w) AS active,
       (SELECT count(*) FROM firsts f WHERE f.first_week = c.w) AS new_users,
       (SELECT count(*) FROM weeks a JOIN weeks b ON a.user_id = b.user_id AND b.w = a.w - 7 WHERE a.w = c.w) AS retained,
       (SELECT count(*) FROM weeks a JOIN firsts f ON a.user_id = f.user_id AND f.first_week < a.w
        WHERE a.w = c.w AND (a.user_id, a.w - 7) NOT IN (SELECT (user_id, w) FROM weeks)) AS returned,
       (SELECT count(*) FROM weeks b WHERE b.w = c.w - 7 AND (b.user_id, b.w + 7) NOT IN (SELECT (user_id, w) FROM weeks)) AS lost
FROM calendar c
