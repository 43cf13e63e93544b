-- Values missing from the curated lookups and samples of unknown subjects.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), v AS (
    SELECT 'foreign_key' AS rule, 'subjects' AS table_name, subject AS key_value, 'condition' AS column_name
    FROM subj WHERE condition IS NOT NULL
      AND condition NOT IN (SELECT name FROM condition_ref WHERE name IS NOT NULL)
    UNION
    SELECT 'foreign_key', 'subjects', subject, 'treatment'
    FROM subj WHERE treatment IS NOT NULL
      AND treatment NOT IN (SELECT name FROM treatment_ref WHERE name IS NOT NULL)
    UNION
    SELECT 'foreign_key', 'samples', sample, 'sample_type'
    FROM samp WHERE sample_type IS NOT NULL
      AND sample_type NOT IN (SELECT name FROM sample_type_ref WHERE name IS NOT NULL)
    UNION
    SELECT 'foreign_key', 'samples', sample, 'subject'
    FROM samp WHERE subject IS NOT NULL
      AND subject NOT IN (SELECT subject FROM subj WHERE subject IS NOT NULL)
)
SELECT DISTINCT * FROM v
