-- Versions of each sample: the winning line of each moment, kept where it changes a value.
WITH moments AS (
    SELECT sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, received_at
    FROM cell_counts WHERE sample IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sample, received_at
        ORDER BY delivery_id DESC, subject DESC NULLS LAST, sample_type DESC NULLS LAST, time_from_treatment_start DESC NULLS LAST,
                 b_cell DESC NULLS LAST, cd8_t_cell DESC NULLS LAST, cd4_t_cell DESC NULLS LAST, nk_cell DESC NULLS LAST,
                 monocyte DESC NULLS LAST) = 1
), marked AS (
    SELECT *, row(subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)::VARCHAR AS v,
           lag(v) OVER (PARTITION BY sample ORDER BY received_at) AS before
    FROM moments
)
SELECT sample, row_number() OVER w AS version, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell,
       nk_cell, monocyte, received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM marked WHERE before IS NULL OR before != v
WINDOW w AS (PARTITION BY sample ORDER BY received_at)
