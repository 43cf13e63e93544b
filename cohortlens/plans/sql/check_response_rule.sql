-- Subjects whose response breaks the treatment rule (fails only when FALSE).
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), v AS (
    SELECT DISTINCT 'response_rule' AS rule, 'subjects' AS table_name, subject AS key_value, 'response' AS column_name
    FROM subj
    WHERE NOT ((treatment = 'none' AND response IS NULL)
               OR (treatment <> 'none' AND response IN ('yes', 'no')))
)
SELECT DISTINCT * FROM v
