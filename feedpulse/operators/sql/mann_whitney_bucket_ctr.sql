-- Mann-Whitney test over the 50 hashed buckets per group, group 1 against 2, test week.
WITH units AS (
    SELECT exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND exp_group IN (1, 2)
    GROUP BY 1, 2
), keyed AS (
    -- user_id's 8 bytes as an unsigned 64-bit integer.
    SELECT *, CAST((CAST(user_id AS HUGEINT) + 18446744073709551616) % 18446744073709551616 AS UHUGEINT) AS x FROM units
), xxh AS (
    -- XXH64 with seed 0 of an 8-byte input, arithmetic modulo 2^64. The primes of the
    -- published algorithm: P1 = 11400714785074694791, P2 = 14029467366897019727,
    -- P3 = 1609587929392839161, P4 = 9650029242287828579, P5 = 2870177450012600261.
    SELECT *, (((((x * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT) << 31) % 18446744073709551616::UHUGEINT
               | (((x * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT) >> 33))
              * 11400714785074694791::UHUGEINT) % 18446744073709551616::UHUGEINT AS k1
    FROM keyed
), h1 AS (
    SELECT *, xor(2870177450012600261::UHUGEINT + 8, k1) AS h FROM xxh  -- P5 + input length
), h2 AS (
    SELECT * REPLACE (((((h << 27) % 18446744073709551616::UHUGEINT | (h >> 37)) * 11400714785074694791::UHUGEINT)
                        % 18446744073709551616::UHUGEINT + 9650029242287828579::UHUGEINT) % 18446744073709551616::UHUGEINT AS h)
    FROM h1
), h3 AS (
    SELECT * REPLACE ((xor(h, h >> 33) * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT AS h) FROM h2
), h4 AS (
    SELECT * REPLACE ((xor(h, h >> 29) * 1609587929392839161::UHUGEINT) % 18446744073709551616::UHUGEINT AS h) FROM h3
), hashed AS (
    SELECT *, CAST(xor(h, h >> 32) % 50 AS INTEGER) AS bucket FROM h4
), buckets AS (
    SELECT exp_group, bucket, count(*) AS users, sum(likes) AS likes, sum(views) AS views,
           CAST(sum(likes) AS DOUBLE) / nullif(sum(views), 0) AS bucket_ctr
    FROM hashed GROUP BY exp_group, bucket
), vals AS (
    SELECT exp_group AS g, bucket_ctr AS v, 1 AS c, 2 AS tr, 'bucket_ctr' AS metric FROM buckets WHERE bucket_ctr IS NOT NULL
), counted AS (
    SELECT v, count_if(g = c) AS a, count_if(g = tr) AS b, c, tr, metric FROM vals GROUP BY v, c, tr, metric
), ranked AS (
    SELECT *, coalesce(sum(b) OVER (ORDER BY v ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_below FROM counted
), stats AS (
    SELECT c, tr, metric, sum(a) AS n_control, sum(b) AS n_treatment, sum(a * (b_below + b / 2.0)) AS u_raw,
           sum(CAST(a + b AS DOUBLE) ^ 3 - (a + b)) AS ties
    FROM ranked GROUP BY c, tr, metric
), z AS (
    SELECT *, CASE WHEN n_control > 0 AND n_treatment > 0 THEN CAST(u_raw AS DOUBLE) END AS u_stat,
           sqrt(n_control * n_treatment / 12.0 * (n_control + n_treatment + 1
                - ties / ((n_control + n_treatment) * (n_control + n_treatment - 1.0)))) AS sigma
    FROM stats
), zz AS (
    SELECT *, CASE WHEN u_stat IS NOT NULL AND sigma > 0
                   THEN (abs(u_stat - n_control * n_treatment / 2.0) - 0.5) / sigma END AS z FROM z
), grid AS (
    SELECT (i + 0.5) / 200000.0 AS u FROM range(200000) r(i)
), tails AS (
    -- 2 * (1 - Phi(z)) by integrating the normal density from z to z + 12.
    SELECT zz.c, zz.tr, zz.metric, 2 * sum(exp(-0.5 * pow(zz.z + 12 * g.u, 2))) * 12 / 200000.0 / sqrt(2 * pi()) AS p
    FROM zz, grid g WHERE zz.z IS NOT NULL GROUP BY ALL
)
SELECT zz.metric, zz.c AS control_group, zz.tr AS treatment_group, CAST(zz.n_control AS BIGINT) AS n_control,
       CAST(zz.n_treatment AS BIGINT) AS n_treatment, zz.u_stat, zz.z,
       CASE WHEN zz.z IS NULL THEN NULL WHEN zz.z <= 0 THEN 1.0 ELSE least(1.0, tails.p) END AS p_value
FROM zz LEFT JOIN tails ON tails.c = zz.c AND tails.tr = zz.tr AND tails.metric = zz.metric
