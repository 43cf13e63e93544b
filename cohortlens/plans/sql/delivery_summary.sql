-- Lines, new lines (first arrival of a line), repeated lines and distinct samples per delivered file.
WITH firsts AS (
    SELECT arg_min(delivery_id, (received_at, delivery_id, source_file)) AS delivery_id,
           arg_min(source_file, (received_at, delivery_id, source_file)) AS source_file
    FROM cell_counts
    GROUP BY project, subject, condition, age, sex, treatment, response, sample, sample_type,
             time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte
), new_lines AS (
    SELECT delivery_id, source_file, count(*) AS new_lines FROM firsts GROUP BY delivery_id, source_file
), per AS (
    SELECT delivery_id, source_file, count(*) AS lines, count(DISTINCT sample) AS samples
    FROM cell_counts GROUP BY delivery_id, source_file
)
SELECT per.delivery_id, per.source_file, CAST(per.lines AS BIGINT) AS lines,
       CAST(coalesce(n.new_lines, 0) AS BIGINT) AS new_lines,
       CAST(per.lines - coalesce(n.new_lines, 0) AS BIGINT) AS repeated_lines, CAST(per.samples AS BIGINT) AS samples
FROM per LEFT JOIN new_lines n ON per.delivery_id = n.delivery_id AND per.source_file = n.source_file
