-- Newest line per subject by received_at, then delivery_id.
SELECT subject, project, condition, age, sex, treatment, response, received_at, delivery_id
FROM (SELECT *, row_number() OVER (PARTITION BY subject ORDER BY received_at DESC, delivery_id DESC) AS rn
      FROM cell_counts WHERE subject IS NOT NULL) t
WHERE rn = 1
