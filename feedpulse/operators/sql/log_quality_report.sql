-- Per log and UTC date: rows, repeated deliveries, rows with a null attribute, rows with unknown values.
WITH f AS (
    SELECT *, count(*) AS copies FROM feed_actions GROUP BY ALL
), m AS (
    SELECT *, count(*) AS copies FROM message_actions GROUP BY ALL
)
SELECT 'feed' AS log, CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, sum(copies) AS rows, sum(copies - 1) AS repeated_rows,
       sum(CASE WHEN action IS NULL OR exp_group IS NULL OR source IS NULL OR age IS NULL OR gender IS NULL OR os IS NULL THEN copies ELSE 0 END) AS null_rows,
       sum(CASE WHEN action NOT IN ('view', 'like') OR os NOT IN ('Android', 'iOS') OR source NOT IN ('ads', 'organic')
                  OR gender NOT IN (0, 1) OR exp_group NOT IN (0, 1, 2, 3, 4) THEN copies ELSE 0 END) AS unexpected_rows
FROM f GROUP BY 2
UNION ALL
SELECT 'message', CAST(time AT TIME ZONE 'UTC' AS DATE), sum(copies), sum(copies - 1),
       sum(CASE WHEN reciever_id IS NULL OR age IS NULL OR gender IS NULL OR os IS NULL THEN copies ELSE 0 END),
       sum(CASE WHEN os NOT IN ('Android', 'iOS') OR gender NOT IN (0, 1) THEN copies ELSE 0 END)
FROM m GROUP BY 2
