SELECT row_number() OVER (ORDER BY avg(salary) DESC, trimmed[7])::INT AS place,
  trimmed[7] AS education, avg(salary) AS avg_salary
FROM records WHERE trimmed[4] = 'United States'
GROUP BY trimmed[7] HAVING count(salary) >= 10
