-- Subject and sample ids that are NULL or carried by several distinct rows.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts), pk AS (
    SELECT 'primary_key' AS rule, 'subjects' AS table_name, subject AS key_value, 'subject' AS column_name,
           CAST(count(*) AS BIGINT) AS versions
    FROM subj GROUP BY subject HAVING count(*) > 1 OR subject IS NULL
    UNION ALL
    SELECT 'primary_key', 'samples', sample, 'sample', CAST(count(*) AS BIGINT)
    FROM samp GROUP BY sample HAVING count(*) > 1 OR sample IS NULL
)
SELECT * FROM pk
