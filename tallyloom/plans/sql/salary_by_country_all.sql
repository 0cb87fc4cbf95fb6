SELECT row_number() OVER (ORDER BY cells[4])::INT AS place, cells[4] AS country, avg(salary) AS avg_salary
FROM records WHERE salary IS NOT NULL
GROUP BY cells[4]
