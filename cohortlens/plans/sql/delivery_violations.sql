-- Lines per delivered file, rule and table whose subject or sample breaks the rule.
WITH subj AS (SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts), samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts),
v_NN AS (
    SELECT 'not_null' AS rule, 'subjects' AS table_name, subject AS key_value, c AS column_name
    FROM subj CROSS JOIN LATERAL (VALUES ('project', project IS NULL), ('condition', condition IS NULL),
        ('age', age IS NULL), ('sex', sex IS NULL), ('treatment', treatment IS NULL)) t(c, bad) WHERE bad
    UNION
    SELECT 'not_null', 'samples', sample, c
    FROM samp CROSS JOIN LATERAL (VALUES ('subject', subject IS NULL), ('sample_type', sample_type IS NULL),
        ('time_from_treatment_start', time_from_treatment_start IS NULL), ('b_cell', b_cell IS NULL),
        ('cd8_t_cell', cd8_t_cell IS NULL), ('cd4_t_cell', cd4_t_cell IS NULL), ('nk_cell', nk_cell IS NULL),
        ('monocyte', monocyte IS NULL)) t(c, bad) WHERE bad
),
v_IDP AS (
    SELECT 'id_prefix' AS rule, 'subjects' AS table_name, subject AS key_value, 'subject' AS column_name
    FROM subj WHERE NOT translate(substr(subject, 1, 3), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'sbj'
    UNION
    SELECT 'id_prefix', 'subjects', subject, 'project'
    FROM subj WHERE NOT translate(substr(project, 1, 3), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'prj'
    UNION
    SELECT 'id_prefix', 'samples', sample, 'sample'
    FROM samp WHERE NOT translate(substr(sample, 1, 6), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'sample'
),
v_NNEG AS (
    SELECT 'non_negative' AS rule, 'subjects' AS table_name, subject AS key_value, 'age' AS column_name
    FROM subj WHERE age < 0
    UNION
    SELECT 'non_negative', 'samples', sample, c
    FROM samp CROSS JOIN LATERAL (VALUES ('time_from_treatment_start', time_from_treatment_start < 0),
        ('b_cell', b_cell < 0), ('cd8_t_cell', cd8_t_cell < 0), ('cd4_t_cell', cd4_t_cell < 0),
        ('nk_cell', nk_cell < 0), ('monocyte', monocyte < 0)) t(c, bad) WHERE bad
),
v_ALW AS (
    SELECT DISTINCT 'allowed_values' AS rule, 'subjects' AS table_name, subject AS key_value, 'sex' AS column_name
    FROM subj WHERE NOT sex IN ('M', 'F', 'unknown')
),
v_RESP AS (
    SELECT DISTINCT 'response_rule' AS rule, 'subjects' AS table_name, subject AS key_value, 'response' AS column_name
    FROM subj
    WHERE NOT ((treatment = 'none' AND response IS NULL)
               OR (treatment <> 'none' AND response IN ('yes', 'no')))
),
v_FK AS (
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
),
pk AS (
    SELECT 'primary_key' AS rule, 'subjects' AS table_name, subject AS key_value, 'subject' AS column_name,
           CAST(count(*) AS BIGINT) AS versions
    FROM subj GROUP BY subject HAVING count(*) > 1 OR subject IS NULL
    UNION ALL
    SELECT 'primary_key', 'samples', sample, 'sample', CAST(count(*) AS BIGINT)
    FROM samp GROUP BY sample HAVING count(*) > 1 OR sample IS NULL
),
viol AS (
SELECT * FROM v_NN UNION SELECT * FROM v_IDP UNION SELECT * FROM v_NNEG UNION SELECT * FROM v_ALW
UNION SELECT * FROM v_RESP UNION SELECT * FROM v_FK UNION SELECT rule, table_name, key_value, column_name FROM pk
), keys AS (
    SELECT DISTINCT rule, table_name, key_value FROM viol
), hits AS (
    SELECT c.delivery_id, c.source_file, k.rule, k.table_name
    FROM cell_counts c JOIN keys k ON k.table_name = 'subjects' AND c.subject IS NOT DISTINCT FROM k.key_value
    UNION ALL
    SELECT c.delivery_id, c.source_file, k.rule, k.table_name
    FROM cell_counts c JOIN keys k ON k.table_name = 'samples' AND c.sample IS NOT DISTINCT FROM k.key_value
)
SELECT delivery_id, source_file, rule, table_name, CAST(count(*) AS BIGINT) AS lines
FROM hits GROUP BY delivery_id, source_file, rule, table_name
