-- Ids without their prefix, ignoring ASCII case only.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), v AS (
    SELECT 'id_prefix' AS rule, 'subjects' AS table_name, subject AS key_value, 'subject' AS column_name
    FROM subj WHERE NOT translate(substr(subject, 1, 3), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'sbj'
    UNION
    SELECT 'id_prefix', 'subjects', subject, 'project'
    FROM subj WHERE NOT translate(substr(project, 1, 3), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'prj'
    UNION
    SELECT 'id_prefix', 'samples', sample, 'sample'
    FROM samp WHERE NOT translate(substr(sample, 1, 6), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'sample'
)
SELECT DISTINCT * FROM v
