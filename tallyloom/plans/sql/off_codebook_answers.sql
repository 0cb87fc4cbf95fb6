SELECT field_name, answer, count(*) AS mentions, count(DISTINCT file_name) AS n_files
FROM record_answers a
WHERE kind IN ('single', 'multi', 'rating')
  AND NOT EXISTS (SELECT 1 FROM survey_choices c WHERE c.field_name = a.field_name AND c.choice = a.answer)
GROUP BY ALL
