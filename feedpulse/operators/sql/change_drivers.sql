-- Contribution of every segment (one or two attributes) to the change from 2025-02-23 to 2025-03-02.
WITH r AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, action,
           [{'i': 1, 'd': 'os', 'v': os}, {'i': 2, 'd': 'gender', 'v': gender::VARCHAR}, {'i': 3, 'd': 'age', 'v': age::VARCHAR},
            {'i': 4, 'd': 'source', 'v': source}, {'i': 5, 'd': 'exp_group', 'v': exp_group::VARCHAR}] AS cells
    FROM feed_actions WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) IN (DATE '2025-02-23', DATE '2025-03-02')
), a AS (
    SELECT count_if(action = 'view' AND date = DATE '2025-03-02') AS v1, count_if(action = 'like' AND date = DATE '2025-03-02') AS l1,
           count_if(action = 'view' AND date = DATE '2025-02-23') AS v8, count_if(action = 'like' AND date = DATE '2025-02-23') AS l8
    FROM r
), s AS (
    SELECT x.d AS d1, x.v AS value_1, y.d AS d2, y.v AS value_2,
           count_if(action = 'view' AND date = DATE '2025-03-02') AS v1, count_if(action = 'like' AND date = DATE '2025-03-02') AS l1,
           count_if(action = 'view' AND date = DATE '2025-02-23') AS v8, count_if(action = 'like' AND date = DATE '2025-02-23') AS l8
    FROM r, unnest(cells) AS one(x), unnest(cells || [{'i': 9, 'd': NULL, 'v': NULL}]) AS two(y)
    WHERE y.i > x.i GROUP BY ALL
)
SELECT 'views' AS metric, d1, value_1, d2, value_2, v1::DOUBLE AS value, v8::DOUBLE AS week_ago, (v1 - v8)::DOUBLE AS contribution FROM s
UNION ALL SELECT 'likes', d1, value_1, d2, value_2, l1::DOUBLE, l8::DOUBLE, (l1 - l8)::DOUBLE FROM s
UNION ALL SELECT 'ctr', d1, value_1, d2, value_2, s.l1 / nullif(s.v1, 0), s.l8 / nullif(s.v8, 0),
       (s.l1 - a.l8 / nullif(a.v8, 0) * s.v1) / nullif(a.v1, 0) - (s.l8 - a.l8 / nullif(a.v8, 0) * s.v8) / nullif(a.v8, 0)
FROM s, a
