-- Row counts of the five loaded tables.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts)
SELECT 'subjects' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM subj
UNION ALL SELECT 'samples', CAST(count(*) AS BIGINT) FROM samp
UNION ALL SELECT 'condition_ref', CAST(count(*) AS BIGINT) FROM (
    SELECT name FROM condition_ref WHERE name IS NOT NULL
    UNION SELECT condition FROM cell_counts WHERE condition IS NOT NULL) t
UNION ALL SELECT 'treatment_ref', CAST(count(*) AS BIGINT) FROM (
    SELECT name FROM treatment_ref WHERE name IS NOT NULL
    UNION SELECT treatment FROM cell_counts WHERE treatment IS NOT NULL) t
UNION ALL SELECT 'sample_type_ref', CAST(count(*) AS BIGINT) FROM (
    SELECT name FROM sample_type_ref WHERE name IS NOT NULL
    UNION SELECT sample_type FROM cell_counts WHERE sample_type IS NOT NULL) t
