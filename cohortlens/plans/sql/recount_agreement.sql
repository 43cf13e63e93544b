-- Spread of repeated counts of a sample around their mean, per project and population.
WITH counts AS (
    SELECT DISTINCT project, sample, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts
    WHERE sample IS NOT NULL AND b_cell >= 0 AND cd8_t_cell >= 0 AND cd4_t_cell >= 0 AND nk_cell >= 0 AND monocyte >= 0
      AND b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte > 0
), shares AS (
    SELECT project, sample, population, count * 100 / total AS x
    FROM (SELECT *, b_cell + cd8_t_cell + cd4_t_cell + nk_cell + monocyte AS total FROM counts) t
    CROSS JOIN LATERAL (VALUES ('b_cell', t.b_cell), ('cd8_t_cell', t.cd8_t_cell), ('cd4_t_cell', t.cd4_t_cell),
                               ('nk_cell', t.nk_cell), ('monocyte', t.monocyte)) AS u(population, count)
), spread AS (
    SELECT x - avg(x) OVER w AS off, count(*) OVER w AS n, project, sample, population FROM shares
    WINDOW w AS (PARTITION BY project, sample, population)
)
SELECT project, population, count(DISTINCT sample) AS samples, count(*) AS counts,
       sqrt(sum(off * off) / (count(*) - count(DISTINCT sample))) AS error_sd, 1.96 * sqrt(2) * error_sd AS repeatability
FROM spread WHERE n > 1 GROUP BY project, population
HAVING count(*) > count(DISTINCT sample)
