SELECT wave, country, education, count(*) AS n, avg(salary) AS avg_salary
FROM (
  SELECT wave, coalesce(country, 'NA') AS country, coalesce(education, 'NA') AS education, salary
  FROM typed WHERE salary IS NOT NULL
)
GROUP BY CUBE (wave, country, education) HAVING count(*) >= 10
