-- Welch t-test of user CTR, group 1 against 2, within each stored OS value, test week.
WITH units AS (
    SELECT os, exp_group, user_id, count_if(action = 'like') AS likes, count_if(action = 'view') AS views,
           CAST(count_if(action = 'like') AS DOUBLE) / nullif(count_if(action = 'view'), 0) AS ctr
    FROM feed_actions
    WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-02-24' AND DATE '2025-03-02' AND exp_group IN (1, 2) AND os IS NOT NULL
    GROUP BY ALL
), vals AS (
    SELECT os, exp_group AS g, ctr AS v, 1 AS c, 2 AS tr, 'ctr' AS metric FROM units WHERE ctr IS NOT NULL
), moments AS (
    SELECT os, count(v) FILTER (WHERE g = c) AS n_control, count(v) FILTER (WHERE g = tr) AS n_treatment,
           avg(v) FILTER (WHERE g = c) AS mean_control, avg(v) FILTER (WHERE g = tr) AS mean_treatment,
           var_samp(v) FILTER (WHERE g = c) / count(v) FILTER (WHERE g = c) AS vc,
           var_samp(v) FILTER (WHERE g = tr) / count(v) FILTER (WHERE g = tr) AS vt, c, tr, metric
    FROM vals GROUP BY os, c, tr, metric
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
    SELECT s.os, s.c, s.tr, s.metric,
           sum(pow(cos(atan(abs(s.t) / sqrt(s.df)) + (pi() / 2 - atan(abs(s.t) / sqrt(s.df))) * g.u), s.df - 1))
             * (pi() / 2 - atan(abs(s.t) / sqrt(s.df)))
           / (sum(pow(cos(pi() / 2 * g.u), s.df - 1)) * pi() / 2) AS p_value
    FROM stats s, grid g WHERE s.t IS NOT NULL GROUP BY s.os, s.c, s.tr, s.metric, s.t, s.df
)
SELECT s.os, s.c AS control_group, s.tr AS treatment_group, s.n_control, s.n_treatment,
       s.mean_control, s.mean_treatment, s.t, s.df, CASE WHEN p.p_value IS NOT NULL THEN least(1.0, p.p_value) END AS p_value
FROM stats s LEFT JOIN tails p ON p.os = s.os AND p.c = s.c AND p.tr = s.tr AND p.metric = s.metric
