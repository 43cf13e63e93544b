-- Sample, response and day of every cohort subject row paired with a cohort sample row.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), pairs AS (
    SELECT samp.sample, subj.response, samp.time_from_treatment_start
    FROM subj JOIN samp ON subj.subject = samp.subject
    WHERE subj.condition = 'melanoma' AND subj.treatment = 'miraclib' AND samp.sample_type = 'PBMC'
)
SELECT * FROM pairs
