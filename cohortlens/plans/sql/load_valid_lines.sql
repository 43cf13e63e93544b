-- Delivered lines that break a rule by their own values, with the names of the rules.
WITH $line_rules
SELECT project, subject, condition, age, sex, treatment, response, sample, sample_type, time_from_treatment_start,
       b_cell, cd8_t_cell, cd4_t_cell, nk_cell, monocyte, delivery_id, source_file, received_at,
       array_to_string(list_sort(list_distinct(broken)), ',') AS broken_rules
FROM judged WHERE len(broken) > 0
