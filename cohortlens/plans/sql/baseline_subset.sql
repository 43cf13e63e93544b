-- Day-0 cohort samples with their subject's attributes.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), base AS (
    SELECT subj.subject, subj.project, subj.condition, subj.age, subj.sex, subj.treatment, subj.response,
           samp.sample, samp.sample_type, samp.time_from_treatment_start,
           samp.b_cell, samp.cd8_t_cell, samp.cd4_t_cell, samp.nk_cell, samp.monocyte
    FROM subj JOIN samp ON subj.subject = samp.subject
    WHERE subj.condition = 'melanoma' AND subj.treatment = 'miraclib'
      AND samp.sample_type = 'PBMC' AND samp.time_from_treatment_start = 0
)
SELECT * FROM base ORDER BY subject NULLS FIRST, project NULLS FIRST, sample NULLS FIRST
