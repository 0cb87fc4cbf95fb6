SELECT row_number() OVER (ORDER BY cells[147])::INT AS place,
  cells[147] AS parents_education, avg(salary) AS avg_salary
FROM records WHERE salary IS NOT NULL AND cells[147] <> 'NA'
GROUP BY cells[147]
