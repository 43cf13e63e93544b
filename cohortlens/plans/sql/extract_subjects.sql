-- Distinct subject attribute rows.
SELECT DISTINCT subject, project, condition, age, sex, treatment, response FROM cell_counts
