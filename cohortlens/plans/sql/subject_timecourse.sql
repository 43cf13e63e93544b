-- Change of each cohort subject's mean relative frequency from day 0 to later days.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), freq AS (
    SELECT sample, total_count, population, count,
           CASE WHEN total_count > 0 THEN count * 100 / total_count END AS percentage, pos
    FROM (SELECT *, CAST(coalesce(b_cell, 0) + coalesce(cd8_t_cell, 0) + coalesce(cd4_t_cell, 0)
                          + coalesce(nk_cell, 0) + coalesce(monocyte, 0) AS BIGINT) AS total_count FROM samp) t
    CROSS JOIN LATERAL (VALUES ('b_cell', t.b_cell, 1), ('cd8_t_cell', t.cd8_t_cell, 2),
                               ('cd4_t_cell', t.cd4_t_cell, 3), ('nk_cell', t.nk_cell, 4),
                               ('monocyte', t.monocyte, 5)) AS u(population, count, pos)
),
pairs AS (
    SELECT samp.sample, subj.subject, subj.response, samp.time_from_treatment_start AS day
    FROM subj JOIN samp ON subj.subject = samp.subject
    WHERE subj.condition = 'melanoma' AND subj.treatment = 'miraclib' AND samp.sample_type = 'PBMC'
      AND samp.time_from_treatment_start IS NOT NULL
), means AS (
    SELECT pairs.subject, pairs.response, freq.population, pairs.day, avg(freq.percentage) AS percentage
    FROM freq JOIN pairs ON freq.sample = pairs.sample
    WHERE freq.percentage IS NOT NULL AND NOT isnan(freq.percentage)
    GROUP BY pairs.subject, pairs.response, freq.population, pairs.day
)
SELECT l.subject, l.response, l.population, l.day AS time_from_treatment_start,
       b.percentage AS baseline_percentage, l.percentage, l.percentage - b.percentage AS change
FROM means l JOIN means b ON l.subject = b.subject AND l.response IS NOT DISTINCT FROM b.response
    AND l.population = b.population AND b.day = 0
WHERE l.day > 0
