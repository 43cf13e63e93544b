-- Curated names plus delivered values, flagging values absent from the curated lookups.
WITH curated AS (
    SELECT 'condition' AS field, name FROM condition_ref WHERE name IS NOT NULL
    UNION SELECT 'treatment', name FROM treatment_ref WHERE name IS NOT NULL
    UNION SELECT 'sample_type', name FROM sample_type_ref WHERE name IS NOT NULL
), seen AS (
    SELECT 'condition' AS field, condition AS name FROM cell_counts WHERE condition IS NOT NULL
    UNION SELECT 'treatment', treatment FROM cell_counts WHERE treatment IS NOT NULL
    UNION SELECT 'sample_type', sample_type FROM cell_counts WHERE sample_type IS NOT NULL
)
SELECT field, name, false AS is_new FROM curated
UNION ALL
SELECT s.field, s.name, true FROM seen s
WHERE NOT EXISTS (SELECT 1 FROM curated c WHERE c.field = s.field AND c.name = s.name)
