-- Row counts of every output the full analysis writes, for the default cohort.
WITH RECURSIVE subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts),
samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts),
freq AS (
    SELECT sample, total_count, population, count,
           CASE WHEN total_count > 0 THEN count * 100 / total_count END AS percentage, pos
    FROM (SELECT *, CAST(coalesce(b_cell, 0) + coalesce(cd8_t_cell, 0) + coalesce(cd4_t_cell, 0)
                          + coalesce(nk_cell, 0) + coalesce(monocyte, 0) AS BIGINT) AS total_count FROM samp) t
    CROSS JOIN LATERAL (VALUES ('b_cell', t.b_cell, 1), ('cd8_t_cell', t.cd8_t_cell, 2),
                               ('cd4_t_cell', t.cd4_t_cell, 3), ('nk_cell', t.nk_cell, 4),
                               ('monocyte', t.monocyte, 5)) AS u(population, count, pos)
),
pairs AS (
    SELECT samp.sample, subj.response, samp.time_from_treatment_start
    FROM subj JOIN samp ON subj.subject = samp.subject
    WHERE subj.condition = 'melanoma' AND subj.treatment = 'miraclib' AND samp.sample_type = 'PBMC'
),
cf AS (
    SELECT freq.sample, freq.population, freq.percentage, pairs.response, pairs.time_from_treatment_start
    FROM freq JOIN pairs ON freq.sample = pairs.sample
),
rows_in AS (
    SELECT population, time_from_treatment_start AS day, response, percentage FROM cf
    WHERE time_from_treatment_start IS NOT NULL
), tests AS (
    SELECT DISTINCT population, day FROM rows_in
), arm AS (
    SELECT population, day, CASE WHEN response = 'no' THEN 1 ELSE 2 END AS g, percentage AS v FROM rows_in
    WHERE response IN ('no', 'yes') AND percentage IS NOT NULL AND NOT isnan(percentage)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY population, day ORDER BY v) AS r0,
           count(*) OVER (PARTITION BY population, day, v) AS t
    FROM arm
), agg AS (
    SELECT population, day,
           CAST(count(*) FILTER (WHERE g = 1) AS BIGINT) AS n1,
           CAST(count(*) FILTER (WHERE g = 2) AS BIGINT) AS n2,
           sum(CASE WHEN g = 1 THEN r0 + (t - 1) / 2.0 END) AS r1,
           sum(CAST(t AS DOUBLE) * t - 1) AS ties
    FROM ranked GROUP BY population, day
), stat AS (
    SELECT tests.population, tests.day, coalesce(agg.n1, 0) AS n1, coalesce(agg.n2, 0) AS n2,
           CASE WHEN agg.n1 > 0 AND agg.n2 > 0 THEN agg.r1 - agg.n1 * (agg.n1 + 1) / 2.0 END AS u1,
           agg.ties
    FROM tests LEFT JOIN agg ON tests.population = agg.population AND tests.day = agg.day
), method AS (
    SELECT *, CASE WHEN u1 IS NULL THEN NULL
                   WHEN least(n1, n2) <= 8 AND ties = 0 THEN 'exact' ELSE 'normal' END AS method,
           CAST(n1 + n2 AS DOUBLE) AS n
    FROM stat
), normal AS (
    SELECT *, sqrt(n1 * n2 / 12.0 * ((n + 1) - ties / (n * (n - 1)))) AS sigma FROM method
), zed AS (
    SELECT *, CASE WHEN sigma > 0 THEN (abs(u1 - n1 * n2 / 2.0) - 0.5) / sigma / sqrt(2.0) END AS x FROM normal
), erfc AS (
    SELECT zed.*, CASE WHEN x IS NULL THEN 1.0 WHEN x <= 0 THEN 1.0 WHEN x > 6 THEN 0.0
                       ELSE greatest(0.0, 1 - (SELECT sum(exp((2 * k + 1) * ln(x) - x * x - lgamma(k + 1.5)))
                                               FROM range(200) r(k))) END AS erfc_x
    FROM zed
), exact_in AS (
    SELECT population, day, least(n1, n2) AS m, greatest(n1, n2) AS kk,
           CAST(floor(least(u1, n1 * n2 - u1) + 1e-9) AS BIGINT) AS u
    FROM method WHERE method = 'exact'
), dist(population, day, m, kk, u, i, c) AS (
    SELECT population, day, m, kk, u, 0,
           list_transform(range(u + 1), lambda j: CASE WHEN j = 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
    FROM exact_in
    UNION ALL
    SELECT population, day, m, kk, u, i + 1,
           list_transform(range(u + 1), lambda j:
               list_sum(list_transform(range(j // (i + 1) + 1), lambda s: c[j - s * (i + 1) + 1])))
    FROM dist WHERE i < m
), divided AS (
    SELECT * FROM dist WHERE i = m
), mult(population, day, m, kk, u, i, c) AS (
    SELECT population, day, m, kk, u, 0, c FROM divided
    UNION ALL
    SELECT population, day, m, kk, u, i + 1,
           list_transform(range(u + 1), lambda j:
               c[j + 1] - CASE WHEN j >= kk + i + 1 THEN c[j - kk - i] ELSE 0.0 END)
    FROM mult WHERE i < m
), exact_p AS (
    SELECT population, day,
           least(1.0, 2.0 * list_sum(c) / exp(lgamma(m + kk + 1) - lgamma(m + 1) - lgamma(kk + 1))) AS p
    FROM mult WHERE i = m
), rt AS (
    SELECT e.population, e.day AS time_from_treatment_start, e.n1, e.n2, e.u1, e.method,
           CASE WHEN e.method = 'exact' THEN x.p
                WHEN e.method = 'normal' THEN CASE WHEN e.sigma > 0 THEN least(1.0, e.erfc_x) ELSE 1.0 END
           END AS p_value
    FROM erfc e LEFT JOIN exact_p x ON e.population = x.population AND e.day = x.day
),
adj AS (
    SELECT population, time_from_treatment_start, p_value,
           CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value / (k / m)) OVER (
               ORDER BY p_value NULLS LAST, population, time_from_treatment_start
               ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS p_adj
    FROM (SELECT *, row_number() OVER (ORDER BY p_value NULLS LAST, population, time_from_treatment_start) AS k,
                 count(p_value) OVER () AS m FROM rt) b
),
pts AS (
    SELECT population, time_from_treatment_start, response, sample, percentage FROM cf
    WHERE time_from_treatment_start IS NOT NULL AND percentage IS NOT NULL AND NOT isnan(percentage)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY population, time_from_treatment_start, response ORDER BY percentage) AS i,
           count(*) OVER (PARTITION BY population, time_from_treatment_start, response) AS n
    FROM pts
), g AS (
    SELECT DISTINCT population, time_from_treatment_start, response, n FROM r
), q AS (
    SELECT g.*, p.name, least(greatest(n * p.p + 0.5, 1), n) AS h
    FROM g CROSS JOIN (VALUES ('q1', 0.25), ('median', 0.5), ('q3', 0.75)) p(name, p)
), qv AS (
    SELECT q.population, q.time_from_treatment_start, q.response, q.n, q.name,
           CASE WHEN hi.percentage IS NULL OR q.h = floor(q.h) THEN lo.percentage
                ELSE lo.percentage + (q.h - floor(q.h)) * (hi.percentage - lo.percentage) END AS val
    FROM q
    JOIN r lo ON lo.population = q.population AND lo.time_from_treatment_start = q.time_from_treatment_start
             AND lo.response IS NOT DISTINCT FROM q.response AND lo.i = floor(q.h)
    LEFT JOIN r hi ON hi.population = q.population AND hi.time_from_treatment_start = q.time_from_treatment_start
             AND hi.response IS NOT DISTINCT FROM q.response AND hi.i = floor(q.h) + 1
), quart AS (
    SELECT population, time_from_treatment_start, response, n,
           max(val) FILTER (WHERE name = 'q1') AS q1, max(val) FILTER (WHERE name = 'median') AS median,
           max(val) FILTER (WHERE name = 'q3') AS q3
    FROM qv GROUP BY population, time_from_treatment_start, response, n
), whisk AS (
    SELECT qu.population, qu.time_from_treatment_start, qu.response, qu.n, qu.q1, qu.median, qu.q3,
           least(qu.q1, min(p.percentage) FILTER (WHERE p.percentage >= qu.q1 - 1.5 * (qu.q3 - qu.q1))) AS lower_whisker,
           greatest(qu.q3, max(p.percentage) FILTER (WHERE p.percentage <= qu.q3 + 1.5 * (qu.q3 - qu.q1))) AS upper_whisker
    FROM quart qu JOIN pts p ON p.population = qu.population
        AND p.time_from_treatment_start = qu.time_from_treatment_start AND p.response IS NOT DISTINCT FROM qu.response
    GROUP BY qu.population, qu.time_from_treatment_start, qu.response, qu.n, qu.q1, qu.median, qu.q3
), box AS (
    SELECT w.*, CAST((SELECT count(*) FROM pts p WHERE p.population = w.population
                      AND p.time_from_treatment_start = w.time_from_treatment_start
                      AND p.response IS NOT DISTINCT FROM w.response
                      AND (p.percentage < w.lower_whisker OR p.percentage > w.upper_whisker)) AS BIGINT) AS outliers
    FROM whisk w
),
base AS (
    SELECT subj.subject, subj.project, subj.condition, subj.age, subj.sex, subj.treatment, subj.response,
           samp.sample, samp.sample_type, samp.time_from_treatment_start,
           samp.b_cell, samp.cd8_t_cell, samp.cd4_t_cell, samp.nk_cell, samp.monocyte
    FROM subj JOIN samp ON subj.subject = samp.subject
    WHERE subj.condition = 'melanoma' AND subj.treatment = 'miraclib'
      AND samp.sample_type = 'PBMC' AND samp.time_from_treatment_start = 0
),
loaded AS (
SELECT 'subjects' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM subj
UNION ALL SELECT 'samples', CAST(count(*) AS BIGINT) FROM samp
UNION ALL SELECT 'condition_ref', CAST(count(*) AS BIGINT) FROM (
    SELECT name FROM condition_ref WHERE name IS NOT NULL
    UNION SELECT condition FROM cell_counts WHERE condition IS NOT NULL) t
UNION ALL SELECT 'treatment_ref', CAST(count(*) AS BIGINT) FROM (
    SELECT name FROM treatment_ref WHERE name IS NOT NULL
    UNION SELECT treatment FROM cell_counts WHERE treatment IS NOT NULL) t
UNION ALL SELECT 'sample_type_ref', CAST(count(*) AS BIGINT) FROM (
    SELECT name FROM sample_type_ref WHERE name IS NOT NULL
    UNION SELECT sample_type FROM cell_counts WHERE sample_type IS NOT NULL) t
)
SELECT table_name AS output_name, row_count FROM loaded
UNION ALL SELECT 'frequencies', CAST(count(*) AS BIGINT) FROM freq
UNION ALL SELECT 'statistics', CAST(count(*) AS BIGINT) FROM adj
UNION ALL SELECT 'significant', CAST(count(*) AS BIGINT) FROM adj WHERE p_adj <= 0.05
UNION ALL SELECT 'box_summary', CAST(count(*) AS BIGINT) FROM box
UNION ALL SELECT 'chart_points', CAST(count(*) AS BIGINT) FROM pts
UNION ALL SELECT 'baseline', CAST(count(*) AS BIGINT) FROM base
UNION ALL SELECT 'samples_per_project', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT project FROM base) t
UNION ALL SELECT 'subjects_by_response', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT response FROM base) t
UNION ALL SELECT 'subjects_by_sex', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT sex FROM base) t
