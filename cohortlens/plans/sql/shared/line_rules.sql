judged AS (
    SELECT *, list_filter([
        CASE WHEN project IS NULL THEN 'not_null' END, CASE WHEN condition IS NULL THEN 'not_null' END,
        CASE WHEN age IS NULL THEN 'not_null' END, CASE WHEN sex IS NULL THEN 'not_null' END,
        CASE WHEN treatment IS NULL THEN 'not_null' END, CASE WHEN subject IS NULL THEN 'not_null' END,
        CASE WHEN sample_type IS NULL THEN 'not_null' END, CASE WHEN time_from_treatment_start IS NULL THEN 'not_null' END,
        CASE WHEN b_cell IS NULL THEN 'not_null' END, CASE WHEN cd8_t_cell IS NULL THEN 'not_null' END,
        CASE WHEN cd4_t_cell IS NULL THEN 'not_null' END, CASE WHEN nk_cell IS NULL THEN 'not_null' END,
        CASE WHEN monocyte IS NULL THEN 'not_null' END,
        CASE WHEN NOT regexp_matches(subject, '^[sS][bB][jJ]') THEN 'id_prefix' END,
        CASE WHEN NOT regexp_matches(project, '^[pP][rR][jJ]') THEN 'id_prefix' END,
        CASE WHEN NOT regexp_matches(sample, '^[sS][aA][mM][pP][lL][eE]') THEN 'id_prefix' END,
        CASE WHEN age < 0 THEN 'non_negative' END, CASE WHEN time_from_treatment_start < 0 THEN 'non_negative' END,
        CASE WHEN b_cell < 0 THEN 'non_negative' END, CASE WHEN cd8_t_cell < 0 THEN 'non_negative' END,
        CASE WHEN cd4_t_cell < 0 THEN 'non_negative' END, CASE WHEN nk_cell < 0 THEN 'non_negative' END,
        CASE WHEN monocyte < 0 THEN 'non_negative' END,
        CASE WHEN sex NOT IN ('M', 'F', 'unknown') THEN 'allowed_values' END,
        CASE WHEN NOT ((treatment = 'none' AND response IS NULL) OR (treatment <> 'none' AND response IN ('yes', 'no')))
             THEN 'response_rule' END,
        CASE WHEN condition NOT IN (SELECT name FROM condition_ref WHERE name IS NOT NULL) THEN 'foreign_key' END,
        CASE WHEN treatment NOT IN (SELECT name FROM treatment_ref WHERE name IS NOT NULL) THEN 'foreign_key' END,
        CASE WHEN sample_type NOT IN (SELECT name FROM sample_type_ref WHERE name IS NOT NULL) THEN 'foreign_key' END,
        CASE WHEN subject IS NULL THEN 'primary_key' END, CASE WHEN sample IS NULL THEN 'primary_key' END
    ], lambda x: x IS NOT NULL) AS broken
    FROM cell_counts
)
