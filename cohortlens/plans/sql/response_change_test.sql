-- Changes of each subject's mean frequencies since day 0, compared between the arms.
WITH RECURSIVE subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts),
samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts),
arms AS (
    SELECT subject, any_value(response) AS response FROM subj
    WHERE condition = 'melanoma' AND treatment = 'miraclib' AND subject IS NOT NULL
    GROUP BY subject HAVING bool_and(coalesce(response = 'no', false)) OR bool_and(coalesce(response = 'yes', false))
), levels AS (
    SELECT subject, response, population, time_from_treatment_start AS day,
           avg(CASE WHEN total > 0 THEN count * 100 / total END) AS level
    FROM (SELECT *, coalesce(b_cell, 0) + coalesce(cd8_t_cell, 0) + coalesce(cd4_t_cell, 0) + coalesce(nk_cell, 0)
                    + coalesce(monocyte, 0) AS total FROM samp JOIN arms USING (subject) WHERE sample_type = 'PBMC') t
    CROSS JOIN LATERAL (VALUES ('b_cell', t.b_cell), ('cd8_t_cell', t.cd8_t_cell), ('cd4_t_cell', t.cd4_t_cell),
                               ('nk_cell', t.nk_cell), ('monocyte', t.monocyte)) AS u(population, count)
    GROUP BY ALL
), rows_in AS (
    SELECT l.population, l.day, l.response, round(l.level - b.level, 9) AS percentage
    FROM levels l JOIN levels b ON l.subject = b.subject AND l.population = b.population AND b.day = 0
    WHERE l.day > 0 AND l.level IS NOT NULL AND b.level IS NOT NULL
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
)
SELECT adj.population, adj.time_from_treatment_start, n_no, n_yes, mean_no, mean_yes, p_value, p_adj
FROM adj JOIN (SELECT population, day, count(*) FILTER (response = 'no') AS n_no, count(*) FILTER (response = 'yes') AS n_yes,
                      sum(CAST(percentage AS DECIMAL(18, 9))) FILTER (response = 'no')::DOUBLE / nullif(count(*) FILTER (response = 'no'), 0) AS mean_no,
                      sum(CAST(percentage AS DECIMAL(18, 9))) FILTER (response = 'yes')::DOUBLE / nullif(count(*) FILTER (response = 'yes'), 0) AS mean_yes
               FROM rows_in GROUP BY population, day) m
    ON adj.population = m.population AND adj.time_from_treatment_start = m.day
