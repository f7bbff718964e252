-- Feed DAU, views, likes, CTR per UTC date (2025-02-03..2025-03-02), overall and per OS, gender, age, source.
WITH rows AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, * FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-03' AND DATE '2025-03-02'
), stacked AS (
    SELECT date, 'total' AS dimension, CAST(NULL AS VARCHAR) AS dimension_value, user_id, action FROM rows
    UNION ALL SELECT date, 'os', os, user_id, action FROM rows WHERE os IS NOT NULL
    UNION ALL SELECT date, 'gender', CAST(gender AS VARCHAR), user_id, action FROM rows WHERE gender IS NOT NULL
    UNION ALL SELECT date, 'age', CAST(age AS VARCHAR), user_id, action FROM rows WHERE age IS NOT NULL
    UNION ALL SELECT date, 'source', source, user_id, action FROM rows WHERE source IS NOT NULL
)
SELECT date, dimension, dimension_value, count(DISTINCT user_id) AS dau,
       count_if(action = 'view') AS views, count_if(action = 'like') AS likes,
       CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS ctr
FROM stacked GROUP BY 1, 2, 3
