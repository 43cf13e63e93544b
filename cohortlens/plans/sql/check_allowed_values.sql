-- Subjects whose sex is not allowed.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), v AS (
    SELECT DISTINCT 'allowed_values' AS rule, 'subjects' AS table_name, subject AS key_value, 'sex' AS column_name
    FROM subj WHERE NOT sex IN ('M', 'F', 'unknown')
)
SELECT DISTINCT * FROM v
