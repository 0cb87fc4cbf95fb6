SELECT wave, coalesce(education, 'NA') AS education, count(*) AS n, avg(salary) AS avg_salary
FROM latest WHERE country = 'United States' AND salary IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 10
