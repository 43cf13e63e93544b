-- Negative ages, days and counts.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), v AS (
    SELECT 'non_negative' AS rule, 'subjects' AS table_name, subject AS key_value, 'age' AS column_name
    FROM subj WHERE age < 0
    UNION
    SELECT 'non_negative', 'samples', sample, c
    FROM samp CROSS JOIN LATERAL (VALUES ('time_from_treatment_start', time_from_treatment_start < 0),
        ('b_cell', b_cell < 0), ('cd8_t_cell', cd8_t_cell < 0), ('cd4_t_cell', cd4_t_cell < 0),
        ('nk_cell', nk_cell < 0), ('monocyte', monocyte < 0)) t(c, bad) WHERE bad
)
SELECT DISTINCT * FROM v
