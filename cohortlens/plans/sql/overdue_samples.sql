-- Follow-up samples (days 7 and 14) that had not arrived 14 days after they were expected.
WITH base AS (
    SELECT subject, min(received_at) AS baseline_at FROM cell_counts
    WHERE subject IS NOT NULL AND time_from_treatment_start = 0 GROUP BY subject
), expected AS (
    SELECT subject, d.day AS time_from_treatment_start, baseline_at, baseline_at + to_hours((d.day + 14) * 24) AS due_at
    FROM base CROSS JOIN (VALUES (7::BIGINT), (14::BIGINT)) AS d(day)
)
SELECT e.* FROM expected e
WHERE due_at < (SELECT max(received_at) FROM cell_counts)
  AND NOT EXISTS (SELECT 1 FROM cell_counts c WHERE c.subject = e.subject AND c.received_at <= e.due_at
                  AND c.time_from_treatment_start = e.time_from_treatment_start)
