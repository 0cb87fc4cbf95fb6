SELECT 'validate_survey_files' AS job, count(*) AS n_rows, coalesce(sum(n_ok), 0)::BIGINT AS control_total
FROM validate_survey_files
UNION ALL SELECT 'clean_responses', count(*), count(*) FILTER (salary_status = 'valid') FROM clean_responses
UNION ALL SELECT 'public_use_file', count(*), count(country) FROM public_use_file
UNION ALL SELECT 'salary_prediction', count(*), count(*) FILTER (salary > 0 AND response_id % 5 <> 0) FROM typed_once
UNION ALL SELECT 'salary_by_language', count(*), coalesce(sum(n), 0)::BIGINT FROM salary_by_language
