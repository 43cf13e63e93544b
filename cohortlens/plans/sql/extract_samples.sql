-- Distinct sample rows.
SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
FROM cell_counts
