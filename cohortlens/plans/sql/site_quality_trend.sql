-- Lines and rule violations per project and week of arrival.
WITH $line_rules,
subj AS (
    SELECT subject AS id, hash(subject, project, condition, age, sex, treatment, response) AS version, min(received_at) AS first
    FROM cell_counts WHERE subject IS NOT NULL GROUP BY ALL
), samp AS (
    SELECT sample AS id, hash(sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell,
                              monocyte) AS version, min(received_at) AS first
    FROM cell_counts WHERE sample IS NOT NULL GROUP BY ALL
), subj_bad AS (
    SELECT DISTINCT a.* FROM subj a JOIN subj b ON a.id = b.id AND a.version <> b.version AND b.first <= a.first
), samp_bad AS (
    SELECT DISTINCT a.* FROM samp a JOIN samp b ON a.id = b.id AND a.version <> b.version AND b.first <= a.first
)
SELECT project, CAST(date_trunc('week', received_at) AS DATE) AS week_start, count(*) AS lines,
       CAST(sum(len(broken) + (s.id IS NOT NULL)::INT + (t.id IS NOT NULL)::INT) AS BIGINT) AS violations,
       sum(len(broken) + (s.id IS NOT NULL)::INT + (t.id IS NOT NULL)::INT) / count(*) AS violations_per_line
FROM judged
LEFT JOIN subj_bad s ON s.id = subject AND s.first = received_at
    AND s.version = hash(subject, project, condition, age, sex, treatment, response)
LEFT JOIN samp_bad t ON t.id = sample AND t.first = received_at
    AND t.version = hash(sample, subject, sample_type, time_from_treatment_start, b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte)
GROUP BY 1, 2
