-- Cohort points with an outlier flag against their group's whiskers.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts),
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
)
SELECT p.population, p.time_from_treatment_start, p.response, p.sample, p.percentage,
       (p.percentage < b.lower_whisker OR p.percentage > b.upper_whisker) AS is_outlier
FROM pts p JOIN box b ON p.population = b.population AND p.time_from_treatment_start = b.time_from_treatment_start
    AND p.response IS NOT DISTINCT FROM b.response
