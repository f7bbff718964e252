-- Likes and views per user and attribute set on 2025-03-02 (UTC).
SELECT DATE '2025-03-02' AS event_date, user_id, age, gender, os,
       count_if(action = 'like') AS likes, count_if(action = 'view') AS views
FROM feed_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2025-03-02'
GROUP BY user_id, age, gender, os
