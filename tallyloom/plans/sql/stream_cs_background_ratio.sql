SELECT wave, count(*) FILTER (major IN (SELECT major FROM computing_majors)) AS matched,
  count(*) AS total, matched / total AS ratio
FROM survey_responses WHERE professional = 'Professional developer'
GROUP BY wave
