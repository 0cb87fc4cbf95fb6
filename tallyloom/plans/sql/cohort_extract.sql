SELECT response_id, country, coalesce(r.major, 'NA') AS major, salary,
  coalesce(r.major IN (SELECT major FROM computing_majors), false) AS computing_major
FROM survey_responses r
WHERE professional = 'Professional developer' AND country <> 'NA' AND salary <> 'NA'
