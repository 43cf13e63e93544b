-- Pettitt's test per project, sample type and population, with U counted from all pairs' signs through ranks.
WITH first AS (
    SELECT project, sample, sample_type, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte,
           date_trunc('week', min(received_at))::DATE AS week
    FROM cell_counts WHERE time_from_treatment_start = 0
    GROUP BY project, sample, sample_type, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
), shares AS (
    SELECT project, sample_type, population, week, count * 100 / total AS x
    FROM (SELECT *, coalesce(b_cell, 0) + coalesce(cd8_t_cell, 0) + coalesce(cd4_t_cell, 0) + coalesce(nk_cell, 0)
                    + coalesce(monocyte, 0) AS total FROM first) t
    CROSS JOIN LATERAL (VALUES ('b_cell', t.b_cell), ('cd8_t_cell', t.cd8_t_cell), ('cd4_t_cell', t.cd4_t_cell),
                               ('nk_cell', t.nk_cell), ('monocyte', t.monocyte)) AS u(population, count)
    WHERE total > 0 AND count IS NOT NULL
), ranked AS (
    SELECT *, 2 * rank() OVER (g ORDER BY x) + count(*) OVER (PARTITION BY project, sample_type, population, x) - 1 - (count(*) OVER g + 1) AS place
    FROM shares WINDOW g AS (PARTITION BY project, sample_type, population)
), weeks AS (
    SELECT project, sample_type, population, week, count(*) AS n, sum(place) AS u, sum(x) AS s FROM ranked GROUP BY ALL
), splits AS (
    SELECT project, sample_type, population, week, sum(n) OVER before AS nb, sum(u) OVER before AS ub, sum(s) OVER before AS sb,
           sum(n) OVER g AS n, sum(s) OVER g AS s
    FROM weeks WINDOW g AS (PARTITION BY project, sample_type, population),
                      before AS (PARTITION BY project, sample_type, population ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), best AS (
    SELECT *, least(1.0, 2 * exp(-6 * ub::DOUBLE ** 2 / (n::DOUBLE ** 3 + n::DOUBLE ** 2))) AS p_value FROM splits WHERE nb IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project, sample_type, population ORDER BY abs(ub) DESC, week) = 1
)
SELECT project, sample_type, population, week AS change_week, nb::BIGINT AS n_before, (n - nb)::BIGINT AS n_after,
       sb / nb AS mean_before, (s - sb) / (n - nb) AS mean_after, p_value,
       least(1.0, min(p_value / (k / m)) OVER (ORDER BY p_value, k ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS p_adj
FROM (SELECT *, row_number() OVER (ORDER BY p_value) AS k, count(*) OVER () AS m FROM best)
