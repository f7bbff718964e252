-- User CTR of groups 1 and 2 (test week) in 30 equal bins over the shared [min, max].
WITH units AS (
    SELECT exp_group, CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS v
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND exp_group IN (1, 2)
    GROUP BY exp_group, user_id
), vals AS (
    SELECT * FROM units WHERE v IS NOT NULL
), edges AS (
    SELECT min(v) AS lo, max(v) AS hi FROM vals
), binned AS (
    SELECT exp_group, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 30)) AS BIGINT) + 1, 30) END AS bin
    FROM vals, edges
), grid AS (
    SELECT g.exp_group, b.bin FROM (SELECT DISTINCT exp_group FROM vals) g, range(1, 31) b(bin)
)
SELECT grid.exp_group, CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * ((hi - lo) / 30) AS bin_start,
       lo + grid.bin * ((hi - lo) / 30) AS bin_end, coalesce(count(binned.bin), 0) AS units
FROM grid CROSS JOIN edges LEFT JOIN binned ON binned.exp_group = grid.exp_group AND binned.bin = grid.bin
GROUP BY grid.exp_group, grid.bin, lo, hi
