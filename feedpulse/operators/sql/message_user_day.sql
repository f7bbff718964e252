-- Sent and received counters on 2025-03-02 for users who both sent and received.
WITH d AS (
    SELECT * FROM message_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) = DATE '2025-03-02'
), sent AS (
    SELECT user_id, age, gender, os, count(reciever_id) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
    FROM d GROUP BY user_id, age, gender, os
), received AS (
    SELECT reciever_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM d WHERE reciever_id IS NOT NULL GROUP BY reciever_id
)
SELECT DATE '2025-03-02' AS event_date, s.user_id, s.age, s.gender, s.os,
       r.messages_received, s.messages_sent, r.users_received, s.users_sent
FROM sent s JOIN received r ON s.user_id = r.user_id
