-- New (user, source) pairs per first-seen UTC date and source.
SELECT first_date, source, count(*) AS new_users
FROM (SELECT user_id, source, CAST(min(time) AT TIME ZONE 'UTC' AS DATE) AS first_date FROM feed_actions GROUP BY 1, 2)
GROUP BY 1, 2
