SELECT row_number() OVER (ORDER BY avg(salary) DESC, country)::INT AS place, country,
  count(*) AS n, avg(salary) AS avg_salary
FROM typed_once WHERE country <> 'NA' AND salary IS NOT NULL
GROUP BY country HAVING count(*) >= 10
