-- Responder comparison for every (condition, treatment, sample_type) cohort, BH within each cohort.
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
    SELECT subj.condition, subj.treatment, samp.sample_type, samp.sample, subj.response,
           samp.time_from_treatment_start
    FROM subj JOIN samp ON subj.subject = samp.subject
    WHERE subj.condition IS NOT NULL AND subj.treatment IS NOT NULL AND samp.sample_type IS NOT NULL
), rows_in AS (
    SELECT pairs.condition, pairs.treatment, pairs.sample_type, freq.population,
           pairs.time_from_treatment_start AS day, pairs.response, freq.percentage
    FROM freq JOIN pairs ON freq.sample = pairs.sample
    WHERE pairs.time_from_treatment_start IS NOT NULL
), tests AS (
    SELECT DISTINCT condition, treatment, sample_type, population, day FROM rows_in
), arm AS (
    SELECT condition, treatment, sample_type, population, day, CASE WHEN response = 'no' THEN 1 ELSE 2 END AS g, percentage AS v
    FROM rows_in
    WHERE response IN ('no', 'yes') AND percentage IS NOT NULL AND NOT isnan(percentage)
), ranked AS (
    SELECT *, rank() OVER (PARTITION BY condition, treatment, sample_type, population, day ORDER BY v) AS r0,
           count(*) OVER (PARTITION BY condition, treatment, sample_type, population, day, v) AS t
    FROM arm
), agg AS (
    SELECT condition, treatment, sample_type, population, day,
           CAST(count(*) FILTER (WHERE g = 1) AS BIGINT) AS n1,
           CAST(count(*) FILTER (WHERE g = 2) AS BIGINT) AS n2,
           sum(CASE WHEN g = 1 THEN r0 + (t - 1) / 2.0 END) AS r1,
           sum(CAST(t AS DOUBLE) * t - 1) AS ties
    FROM ranked GROUP BY condition, treatment, sample_type, population, day
), stat AS (
    SELECT tests.condition, tests.treatment, tests.sample_type, tests.population, tests.day,
           coalesce(agg.n1, 0) AS n1, coalesce(agg.n2, 0) AS n2,
           CASE WHEN agg.n1 > 0 AND agg.n2 > 0 THEN agg.r1 - agg.n1 * (agg.n1 + 1) / 2.0 END AS u1,
           agg.ties
    FROM tests LEFT JOIN agg ON tests.condition = agg.condition AND tests.treatment = agg.treatment
        AND tests.sample_type = agg.sample_type AND tests.population = agg.population AND tests.day = agg.day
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
    SELECT condition, treatment, sample_type, population, day, least(n1, n2) AS m, greatest(n1, n2) AS kk,
           CAST(floor(least(u1, n1 * n2 - u1) + 1e-9) AS BIGINT) AS u
    FROM method WHERE method = 'exact'
), dist(condition, treatment, sample_type, population, day, m, kk, u, i, c) AS (
    SELECT condition, treatment, sample_type, population, day, m, kk, u, 0,
           list_transform(range(u + 1), lambda j: CASE WHEN j = 0 THEN CAST(1 AS DOUBLE) ELSE CAST(0 AS DOUBLE) END)
    FROM exact_in
    UNION ALL
    SELECT condition, treatment, sample_type, population, day, m, kk, u, i + 1,
           list_transform(range(u + 1), lambda j:
               list_sum(list_transform(range(j // (i + 1) + 1), lambda s: c[j - s * (i + 1) + 1])))
    FROM dist WHERE i < m
), mult(condition, treatment, sample_type, population, day, m, kk, u, i, c) AS (
    SELECT condition, treatment, sample_type, population, day, m, kk, u, 0, c FROM dist WHERE i = m
    UNION ALL
    SELECT condition, treatment, sample_type, population, day, m, kk, u, i + 1,
           list_transform(range(u + 1), lambda j:
               c[j + 1] - CASE WHEN j >= kk + i + 1 THEN c[j - kk - i] ELSE 0.0 END)
    FROM mult WHERE i < m
), exact_p AS (
    SELECT condition, treatment, sample_type, population, day,
           least(1.0, 2.0 * list_sum(c) / exp(lgamma(m + kk + 1) - lgamma(m + 1) - lgamma(kk + 1))) AS p
    FROM mult WHERE i = m
), rt AS (
    SELECT e.condition, e.treatment, e.sample_type, e.population, e.day AS time_from_treatment_start,
           e.n1, e.n2,
           CASE WHEN e.method = 'exact' THEN x.p
                WHEN e.method = 'normal' THEN CASE WHEN e.sigma > 0 THEN least(1.0, e.erfc_x) ELSE 1.0 END
           END AS p_value
    FROM erfc e LEFT JOIN exact_p x ON e.condition = x.condition AND e.treatment = x.treatment
        AND e.sample_type = x.sample_type AND e.population = x.population AND e.day = x.day
)
SELECT condition, treatment, sample_type, population, time_from_treatment_start, n1, n2, p_value,
       CASE WHEN p_value IS NOT NULL THEN least(1.0, min(p_value / (k / m)) OVER (
           PARTITION BY condition, treatment, sample_type
           ORDER BY p_value NULLS LAST, population, time_from_treatment_start
           ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) END AS p_adj
FROM (SELECT *, row_number() OVER (PARTITION BY condition, treatment, sample_type
                                   ORDER BY p_value NULLS LAST, population, time_from_treatment_start) AS k,
             count(p_value) OVER (PARTITION BY condition, treatment, sample_type) AS m FROM rt) b
