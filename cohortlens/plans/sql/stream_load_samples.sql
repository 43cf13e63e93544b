-- Newest line per sample by received_at, then delivery_id.
SELECT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell,
       nk_cell, monocyte, received_at, delivery_id
FROM (SELECT *, row_number() OVER (PARTITION BY sample ORDER BY received_at DESC, delivery_id DESC) AS rn
      FROM cell_counts WHERE sample IS NOT NULL) t
WHERE rn = 1
