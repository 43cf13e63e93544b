-- Required attributes that are NULL.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), v AS (
    SELECT 'not_null' AS rule, 'subjects' AS table_name, subject AS key_value, c AS column_name
    FROM subj CROSS JOIN LATERAL (VALUES ('project', project IS NULL), ('condition', condition IS NULL),
        ('age', age IS NULL), ('sex', sex IS NULL), ('treatment', treatment IS NULL)) t(c, bad) WHERE bad
    UNION
    SELECT 'not_null', 'samples', sample, c
    FROM samp CROSS JOIN LATERAL (VALUES ('subject', subject IS NULL), ('sample_type', sample_type IS NULL),
        ('time_from_treatment_start', time_from_treatment_start IS NULL), ('b_cell', b_cell IS NULL),
        ('cd8_t_cell', cd8_t_cell IS NULL), ('cd4_t_cell', cd4_t_cell IS NULL), ('nk_cell', nk_cell IS NULL),
        ('monocyte', monocyte IS NULL)) t(c, bad) WHERE bad
)
SELECT DISTINCT * FROM v
