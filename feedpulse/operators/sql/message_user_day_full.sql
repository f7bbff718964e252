-- As message_user_day, also keeping send-only groups and receive-only users.
WITH d AS (
    SELECT * FROM message_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2025-03-02'
), sent AS (
    SELECT user_id, age, gender, os, count(reciever_id) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
    FROM d GROUP BY user_id, age, gender, os
), received AS (
    SELECT reciever_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM d WHERE reciever_id IS NOT NULL GROUP BY reciever_id
)
SELECT DATE '2025-03-02' AS event_date, coalesce(s.user_id, r.user_id) AS user_id, s.age, s.gender, s.os,
       coalesce(r.messages_received, 0) AS messages_received, coalesce(s.messages_sent, 0) AS messages_sent,
       coalesce(r.users_received, 0) AS users_received, coalesce(s.users_sent, 0) AS users_sent
FROM sent s FULL JOIN received r ON s.user_id = r.user_id
