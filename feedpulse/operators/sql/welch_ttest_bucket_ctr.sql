-- Welch t-test over the 50 hashed buckets per group, group 1 against 2, test week.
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
), moments AS (
    SELECT count(v) FILTER (WHERE g = c) AS n_control, count(v) FILTER (WHERE g = tr) AS n_treatment,
           avg(v) FILTER (WHERE g = c) AS mean_control, avg(v) FILTER (WHERE g = tr) AS mean_treatment,
           var_samp(v) FILTER (WHERE g = c) / count(v) FILTER (WHERE g = c) AS vc,
           var_samp(v) FILTER (WHERE g = tr) / count(v) FILTER (WHERE g = tr) AS vt, c, tr, metric
    FROM vals GROUP BY c, tr, metric
), stats AS (
    SELECT *,
        CASE WHEN n_control >= 2 AND n_treatment >= 2 AND vc + vt > 0 THEN (mean_control - mean_treatment) / sqrt(vc + vt) END AS t,
        CASE WHEN n_control >= 2 AND n_treatment >= 2 AND vc + vt > 0
             THEN (vc + vt) * (vc + vt) / (vc * vc / (n_control - 1) + vt * vt / (n_treatment - 1)) END AS df
    FROM moments
), grid AS (
    SELECT (i + 0.5) / 200000.0 AS u FROM range(200000) r(i)
), tails AS (
    -- Two-sided Student t tail: integral of cos^(df-1) from atan(|t|/sqrt(df)) to pi/2 over the same from 0.
    SELECT s.c, s.tr, s.metric,
           sum(pow(cos(atan(abs(s.t) / sqrt(s.df)) + (pi() / 2 - atan(abs(s.t) / sqrt(s.df))) * g.u), s.df - 1))
             * (pi() / 2 - atan(abs(s.t) / sqrt(s.df)))
           / (sum(pow(cos(pi() / 2 * g.u), s.df - 1)) * pi() / 2) AS p_value
    FROM stats s, grid g WHERE s.t IS NOT NULL GROUP BY s.c, s.tr, s.metric, s.t, s.df
)
SELECT s.metric, s.c AS control_group, s.tr AS treatment_group, s.n_control, s.n_treatment,
       s.mean_control, s.mean_treatment, s.t, s.df, CASE WHEN p.p_value IS NOT NULL THEN least(1.0, p.p_value) END AS p_value
FROM stats s LEFT JOIN tails p ON p.c = s.c AND p.tr = s.tr AND p.metric = s.metric
