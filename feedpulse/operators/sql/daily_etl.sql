-- Summary table after loading 2025-03-02 (run date 2025-03-03): that day's rows replaced.
WITH f AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, age, gender, os, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM feed_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-03-02' AND DATE '2025-03-02'
    GROUP BY event_date, user_id, age, gender, os
), d AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, * FROM message_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-03-02' AND DATE '2025-03-02'
), sent AS (
    SELECT event_date, user_id, age, gender, os, count(reciever_id) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
    FROM d GROUP BY event_date, user_id, age, gender, os
), received AS (
    SELECT event_date, reciever_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
    FROM d WHERE reciever_id IS NOT NULL GROUP BY event_date, reciever_id
), m AS (
    SELECT s.*, r.messages_received, r.users_received FROM sent s JOIN received r ON s.event_date = r.event_date AND s.user_id = r.user_id
), a AS (
    SELECT coalesce(f.event_date, m.event_date) AS event_date, coalesce(f.age, m.age) AS age, coalesce(f.gender, m.gender) AS gender, coalesce(f.os, m.os) AS os,
           coalesce(f.likes, 0) AS likes, coalesce(f.views, 0) AS views,
           coalesce(m.messages_received, 0) AS messages_received, coalesce(m.messages_sent, 0) AS messages_sent,
           coalesce(m.users_received, 0) AS users_received, coalesce(m.users_sent, 0) AS users_sent
    FROM f FULL JOIN m
      ON f.event_date = m.event_date AND f.user_id = m.user_id AND f.age IS NOT DISTINCT FROM m.age
     AND f.gender IS NOT DISTINCT FROM m.gender AND f.os IS NOT DISTINCT FROM m.os
), stacked AS (
    SELECT 'age' AS dimension, CAST(age AS VARCHAR) AS dimension_value, * EXCLUDE (age, gender, os, event_date), event_date FROM a
    UNION ALL SELECT 'gender', CAST(gender AS VARCHAR), * EXCLUDE (age, gender, os, event_date), event_date FROM a
    UNION ALL SELECT 'os', os, * EXCLUDE (age, gender, os, event_date), event_date FROM a
), fresh AS (
SELECT event_date, dimension, dimension_value,
       CAST(sum(views) AS INTEGER) AS views, CAST(sum(likes) AS INTEGER) AS likes,
       CAST(sum(messages_received) AS INTEGER) AS messages_received, CAST(sum(messages_sent) AS INTEGER) AS messages_sent,
       CAST(sum(users_received) AS INTEGER) AS users_received, CAST(sum(users_sent) AS INTEGER) AS users_sent
FROM stacked WHERE dimension_value IS NOT NULL
GROUP BY event_date, dimension, dimension_value
)
SELECT * FROM activity_summary WHERE event_date <> DATE '2025-03-02'
UNION ALL
SELECT * FROM fresh
