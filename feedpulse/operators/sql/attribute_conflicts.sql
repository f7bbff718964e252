-- Per UTC date: feed users, users with more than one (age, gender, os) set, their share and rows.
WITH per_user AS (
    SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS date, user_id,
           count(DISTINCT (coalesce(CAST(age AS VARCHAR), '<null>') || '|' || coalesce(CAST(gender AS VARCHAR), '<null>')
                           || '|' || coalesce(os, '<null>'))) AS sets,
           count(*) AS user_rows
    FROM feed_actions GROUP BY 1, 2
)
SELECT date, count(*) AS users, count_if(sets > 1) AS conflicted_users,
       count_if(sets > 1) / count(*) AS conflicted_share,
       coalesce(sum(user_rows) FILTER (WHERE sets > 1), 0) AS conflicted_rows
FROM per_user GROUP BY date
