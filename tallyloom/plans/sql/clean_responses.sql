SELECT response_id, wave, nullif(professional, 'NA') AS professional, nullif(country, 'NA') AS country,
  nullif(education, 'NA') AS education, nullif(major, 'NA') AS major,
  nullif(parents_education, 'NA') AS parents_education, language_items AS languages, ide_items AS ides, salary,
  CASE WHEN salary IS NOT NULL THEN 'valid' WHEN salary_text <> 'NA' THEN 'invalid' ELSE 'missing' END
    AS salary_status
FROM typed_once
