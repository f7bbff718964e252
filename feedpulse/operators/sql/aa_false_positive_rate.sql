-- Share of A/A p-values at or below 0.05 (percent, half-even to 2 places).
WITH units AS (
    SELECT exp_group, user_id, CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-17' AND DATE '2025-02-23' AND exp_group IN (2, 3)
    GROUP BY 1, 2
), pool AS (
    SELECT * FROM units WHERE ctr IS NOT NULL
), ranked AS (
    SELECT p.exp_group, p.ctr, r.replicate,
           row_number() OVER (PARTITION BY r.replicate, p.exp_group
                              ORDER BY CAST(('0x' || substr(md5('42:' || r.replicate || ':' || p.user_id), 1, 13)) AS BIGINT), p.user_id) AS rn
    FROM pool p, range(1, 10001) r(replicate)
), moments AS (
    SELECT replicate,
           count(ctr) FILTER (WHERE exp_group = 2) AS n_c, count(ctr) FILTER (WHERE exp_group = 3) AS n_t,
           avg(ctr) FILTER (WHERE exp_group = 2) AS m_c, avg(ctr) FILTER (WHERE exp_group = 3) AS m_t,
           var_samp(ctr) FILTER (WHERE exp_group = 2) / count(ctr) FILTER (WHERE exp_group = 2) AS vc,
           var_samp(ctr) FILTER (WHERE exp_group = 3) / count(ctr) FILTER (WHERE exp_group = 3) AS vt
    FROM ranked WHERE rn <= 500 GROUP BY replicate
), stats AS (
    SELECT replicate,
        CASE WHEN n_c >= 2 AND n_t >= 2 AND vc + vt > 0 THEN (m_c - m_t) / sqrt(vc + vt) END AS t,
        CASE WHEN n_c >= 2 AND n_t >= 2 AND vc + vt > 0 THEN (vc + vt) * (vc + vt) / (vc * vc / (n_c - 1) + vt * vt / (n_t - 1)) END AS df
    FROM moments
), pairs AS (
    SELECT DISTINCT t, df FROM stats WHERE t IS NOT NULL
), grid AS (
    SELECT (i + 0.5) / 200000.0 AS u FROM range(200000) r(i)
), tails AS (
    -- Two-sided Student t tail by integrating cos^(df-1).
    SELECT s.t, s.df,
           least(1.0, sum(pow(cos(atan(abs(s.t) / sqrt(s.df)) + (pi() / 2 - atan(abs(s.t) / sqrt(s.df))) * g.u), s.df - 1))
             * (pi() / 2 - atan(abs(s.t) / sqrt(s.df))) / (sum(pow(cos(pi() / 2 * g.u), s.df - 1)) * pi() / 2)) AS p_value
    FROM pairs s, grid g GROUP BY s.t, s.df
), pvalues AS (
    SELECT CAST(s.replicate AS INTEGER) AS replicate, s.t, p.p_value
    FROM stats s LEFT JOIN tails p ON p.t = s.t AND p.df = s.df
)
SELECT count(p_value) AS replicates, count_if(p_value <= 0.05) AS significant,
       round_even(100.0 * count_if(p_value <= 0.05) / nullif(count(p_value), 0), 2) AS percent
FROM pvalues
