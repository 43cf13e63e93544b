-- Box-plot points of the cohort as the chart datasets hold them.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), freq AS (
    SELECT sample, total_count, population, count,
           CASE WHEN total_count > 0 THEN count * 100 / total_count END AS percentage, pos
    FROM (SELECT *, CAST(coalesce(b_cell, 0) + coalesce(cd8_t_cell, 0) + coalesce(cd4_t_cell, 0)
                          + coalesce(nk_cell, 0) + coalesce(monocyte, 0) AS BIGINT) AS total_count FROM samp) t
    CROSS JOIN LATERAL (VALUES ('b_cell', t.b_cell, 1), ('cd8_t_cell', t.cd8_t_cell, 2),
                               ('cd4_t_cell', t.cd4_t_cell, 3), ('nk_cell', t.nk_cell, 4),
                               ('monocyte', t.monocyte, 5)) AS u(population, count, pos)
), pairs AS (
    SELECT samp.sample, subj.response, samp.time_from_treatment_start
    FROM subj JOIN samp ON subj.subject = samp.subject
    WHERE subj.condition = 'melanoma' AND subj.treatment = 'miraclib' AND samp.sample_type = 'PBMC'
), cf AS (
    SELECT freq.sample, freq.population, freq.percentage, pairs.response, pairs.time_from_treatment_start
    FROM freq JOIN pairs ON freq.sample = pairs.sample
)
SELECT population, time_from_treatment_start, response, percentage FROM cf
WHERE time_from_treatment_start IS NOT NULL AND percentage IS NOT NULL AND NOT isnan(percentage)
