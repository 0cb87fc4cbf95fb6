SELECT trimmed[4] AS country, count(*) AS n, sum(salary) AS salary_sum,
  CASE WHEN count(*) >= 10 THEN avg(salary) END AS avg_salary
FROM records WHERE trimmed[4] <> 'NA' AND salary IS NOT NULL
GROUP BY trimmed[4]
