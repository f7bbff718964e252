-- Messages per UTC day and messages per distinct sender (half-even, 2 places), R = 2025-03-03.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date,
       count(reciever_id) AS messages,
       round_even(CAST(count(reciever_id) AS DOUBLE) / count(DISTINCT user_id), 2) AS avg_messages
FROM message_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-23' AND DATE '2025-03-02'
GROUP BY 1
