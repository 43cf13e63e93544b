-- Response to two drugs per condition: Mantel-Haenszel odds ratio and test over projects.
WITH subj AS (
    SELECT subject, any_value(project) AS project, any_value(condition) AS condition, any_value(treatment) AS treatment,
           any_value(response) AS response
    FROM cell_counts WHERE subject IS NOT NULL GROUP BY subject
    HAVING count(DISTINCT project) = 1 AND count(DISTINCT condition) = 1 AND count(DISTINCT treatment) = 1
       AND count(DISTINCT response) = 1
), tables AS (
    SELECT condition, project,
           (count(*) FILTER (treatment = 'miraclib' AND response = 'yes'))::DOUBLE AS a,
           (count(*) FILTER (treatment = 'miraclib' AND response = 'no'))::DOUBLE AS b,
           (count(*) FILTER (treatment = 'phauximab' AND response = 'yes'))::DOUBLE AS c,
           (count(*) FILTER (treatment = 'phauximab' AND response = 'no'))::DOUBLE AS d
    FROM subj WHERE treatment IN ('miraclib', 'phauximab') AND response IN ('yes', 'no') GROUP BY ALL
), sums AS (
    SELECT condition, sum(a + b)::BIGINT AS subjects, sum(a)::BIGINT AS responders, sum(c + d)::BIGINT AS comparator_subjects,
           sum(c)::BIGINT AS comparator_responders, sum(a * d / (a + b + c + d)) / nullif(sum(b * c / (a + b + c + d)), 0) AS odds_ratio,
           abs(sum(a - (a + b) * (a + c) / (a + b + c + d)) FILTER (a + b + c + d > 1))
           / nullif(sqrt(sum((a + b) * (c + d) * (a + c) * (b + d) / ((a + b + c + d) ** 2 * (a + b + c + d - 1)))
                         FILTER (a + b + c + d > 1)), 0) / sqrt(2) AS x
    FROM tables GROUP BY condition
)
SELECT condition, subjects, responders, comparator_subjects, comparator_responders, odds_ratio,
       CASE WHEN x IS NULL THEN NULL WHEN x <= 0 THEN 1.0 WHEN x > 6 THEN 0.0
            ELSE greatest(0, 1 - list_sum(list_transform(range(0, 200), lambda k: exp((2 * k + 1) * ln(x) - x * x - lgamma(k + 1.5))))) END AS p_value
FROM sums
