-- Distinct non-NULL values of the lookup-controlled columns.
SELECT 'condition' AS field, condition AS name FROM cell_counts WHERE condition IS NOT NULL
UNION SELECT 'treatment', treatment FROM cell_counts WHERE treatment IS NOT NULL
UNION SELECT 'sample_type', sample_type FROM cell_counts WHERE sample_type IS NOT NULL
