-- The most frequent value of each attribute per user (then the latest, then the smallest) over the clean rows.
WITH f AS (
    SELECT DISTINCT * REPLACE (
        CASE translate(trim(action, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'view' THEN 'view' WHEN 'like' THEN 'like' ELSE action END AS action,
        CASE translate(trim(os, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE os END AS os)
    FROM feed_actions
), m AS (
    SELECT DISTINCT * REPLACE (
        CASE translate(trim(os, E' \t\r\n'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'android' THEN 'Android' WHEN 'ios' THEN 'iOS' ELSE os END AS os)
    FROM message_actions
), facts AS (
    SELECT user_id, time AT TIME ZONE 'UTC' AS t, os, gender, age, source, exp_group FROM f WHERE action IN ('view', 'like')
    UNION ALL SELECT user_id, time AT TIME ZONE 'UTC', os, gender, age, NULL, NULL FROM m
), kept AS (
    SELECT * FROM facts WHERE t >= TIMESTAMP '2025-02-03' AND t < TIMESTAMP '2025-03-03'
), cells AS (
    SELECT user_id, t, unnest([{'n': 'os', 's': os, 'i': 0}, {'n': 'source', 's': source, 'i': 0}, {'n': 'gender', 's': gender::VARCHAR, 'i': gender},
                               {'n': 'age', 's': age::VARCHAR, 'i': age}, {'n': 'exp_group', 's': exp_group::VARCHAR, 'i': exp_group}]) AS c
    FROM kept
), ranked AS (
    SELECT user_id, c.n AS n, c.s AS s, row_number() OVER (PARTITION BY user_id, c.n ORDER BY count(*) DESC, max(t) DESC, c.i, c.s) AS place
    FROM cells WHERE c.s IS NOT NULL GROUP BY user_id, c.n, c.s, c.i
), settled AS (
    SELECT user_id, max(s) FILTER (n = 'os' AND place = 1) AS os, max(s) FILTER (n = 'gender' AND place = 1)::INT AS gender,
           max(s) FILTER (n = 'age' AND place = 1)::INT AS age, max(s) FILTER (n = 'source' AND place = 1) AS source,
           max(s) FILTER (n = 'exp_group' AND place = 1)::INT AS exp_group, max(place) > 1 AS conflicting
    FROM ranked GROUP BY user_id
)
SELECT k.user_id, any_value(os) AS os, any_value(s.gender) AS gender, any_value(s.age) AS age, any_value(s.source) AS source,
       any_value(s.exp_group) AS exp_group, coalesce(any_value(conflicting), false) AS conflicting, min(t) AS first_time, max(t) AS last_time
FROM (SELECT user_id, t FROM kept) k LEFT JOIN settled s USING (user_id) GROUP BY k.user_id
