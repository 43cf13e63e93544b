-- Sample rows whose total count is 0 or less.
WITH samp AS (SELECT DISTINCT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte FROM cell_counts)
SELECT sample, total_count FROM (
    SELECT sample, CAST(coalesce(b_cell, 0) + coalesce(cd8_t_cell, 0) + coalesce(cd4_t_cell, 0)
                        + coalesce(nk_cell, 0) + coalesce(monocyte, 0) AS BIGINT) AS total_count
    FROM samp) t
WHERE total_count <= 0
