-- Records per question, offered respondent category and offered answer.
SELECT c.field_name, c.cohort, c.cell AS answer, count(*) AS n
FROM record_cells c
JOIN survey_choices a ON a.field_name = c.field_name AND a.choice = c.cell
JOIN survey_choices p ON p.field_name = 'professional' AND p.choice = c.cohort
WHERE c.kind IN ('single', 'rating') AND c.field_no <> 1
GROUP BY ALL
