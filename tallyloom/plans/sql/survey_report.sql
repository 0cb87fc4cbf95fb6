SELECT 'cs_background_ratio' AS analysis, 1 AS place, label AS result_key, ratio AS result_value
FROM cs_background_ratio
UNION ALL SELECT 'top_ides', * FROM top_ides
UNION ALL SELECT 'top_languages', * FROM top_languages
UNION ALL SELECT 'salary_by_country', * FROM salary_by_country
UNION ALL SELECT 'salary_by_education', * FROM salary_by_education
UNION ALL SELECT 'salary_by_country_all', * FROM salary_by_country_all
UNION ALL SELECT 'salary_by_parents_education', * FROM salary_by_parents_education
