-- Treatment (2) minus control (1) bootstrap CTR per replicate: count, mean, range, 95% percentile interval.
WITH units AS (
    SELECT exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND exp_group IN (1, 2)
    GROUP BY 1, 2
), cdf AS (
    -- P(K <= k) for K ~ Poisson(1).
    SELECT k, sum(exp(-1 - lgamma(k + 1))) OVER (ORDER BY k) AS c FROM range(0, 25) t(k)
), draws AS (
    SELECT u.exp_group, r.replicate, u.likes, u.views,
           CAST(('0x' || substr(md5('42:' || r.replicate || ':' || u.user_id), 1, 13)) AS BIGINT) / 4503599627370496.0 AS x
    FROM units u, range(1, 2001) r(replicate)
), weighted AS (
    SELECT d.exp_group, d.replicate, d.likes, d.views, count(cdf.k) AS w
    FROM draws d LEFT JOIN cdf ON cdf.c <= d.x
    GROUP BY d.exp_group, d.replicate, d.likes, d.views, d.x
), boot AS (
    SELECT exp_group, replicate, CAST(sum(w * likes) AS DOUBLE) / nullif(sum(w * views), 0) AS boot_ctr
    FROM weighted GROUP BY 1, 2
), diffs AS (
    SELECT max(boot_ctr) FILTER (WHERE exp_group = 2) - max(boot_ctr) FILTER (WHERE exp_group = 1) AS d
    FROM boot GROUP BY replicate
), kept AS (
    SELECT d FROM diffs WHERE d IS NOT NULL
)
SELECT count(d) AS replicates, avg(d) AS mean_diff, min(d) AS min_diff, max(d) AS max_diff,
       quantile_cont(d, 0.025) AS ci_low, quantile_cont(d, 0.975) AS ci_high,
       quantile_cont(d, 0.025) <= 0 AND quantile_cont(d, 0.975) >= 0 AS crosses_zero
FROM kept
