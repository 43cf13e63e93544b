-- The fifteen flat columns of the delivered lines.
SELECT project, subject, condition, age, sex, treatment, response, sample, sample_type,
       time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM cell_counts
