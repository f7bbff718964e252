-- Senders, messages and messages per sender per UTC date, overall and per OS, gender, age.
WITH rows AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, * FROM message_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-03' AND DATE '2025-03-02'
), stacked AS (
    SELECT date, 'total' AS dimension, CAST(NULL AS VARCHAR) AS dimension_value, user_id, reciever_id FROM rows
    UNION ALL SELECT date, 'os', os, user_id, reciever_id FROM rows WHERE os IS NOT NULL
    UNION ALL SELECT date, 'gender', CAST(gender AS VARCHAR), user_id, reciever_id FROM rows WHERE gender IS NOT NULL
    UNION ALL SELECT date, 'age', CAST(age AS VARCHAR), user_id, reciever_id FROM rows WHERE age IS NOT NULL
)
SELECT date, dimension, dimension_value, count(DISTINCT user_id) AS senders, count(reciever_id) AS messages,
       CAST(count(reciever_id) AS DOUBLE) / count(DISTINCT user_id) AS messages_per_sender
FROM stacked GROUP BY 1, 2, 3
