-- Frequencies of the newest line per sample; NULL percentage when the total is 0 or less.
WITH samp AS (SELECT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell,
       nk_cell, monocyte, received_at, delivery_id
FROM (SELECT *, row_number() OVER (PARTITION BY sample ORDER BY received_at DESC, delivery_id DESC) AS rn
      FROM cell_counts WHERE sample IS NOT NULL) t
WHERE rn = 1), freq AS (
    SELECT sample, total_count, population, count,
           CASE WHEN total_count > 0 THEN count * 100 / total_count END AS percentage, pos
    FROM (SELECT *, CAST(coalesce(b_cell, 0) + coalesce(cd8_t_cell, 0) + coalesce(cd4_t_cell, 0)
                          + coalesce(nk_cell, 0) + coalesce(monocyte, 0) AS BIGINT) AS total_count FROM samp) t
    CROSS JOIN LATERAL (VALUES ('b_cell', t.b_cell, 1), ('cd8_t_cell', t.cd8_t_cell, 2),
                               ('cd4_t_cell', t.cd4_t_cell, 3), ('nk_cell', t.nk_cell, 4),
                               ('monocyte', t.monocyte, 5)) AS u(population, count, pos)
)
SELECT sample, total_count, population, count, percentage FROM freq
