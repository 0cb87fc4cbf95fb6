SELECT country, count(*) AS n, avg(salary) AS avg_salary
FROM typed WHERE country <> 'NA' AND salary IS NOT NULL
GROUP BY country
