SELECT row_number() OVER (ORDER BY avg(salary) DESC, trimmed[4])::INT AS place,
  trimmed[4] AS country, avg(salary) AS avg_salary
FROM records WHERE trimmed[4] <> 'NA'
GROUP BY trimmed[4] HAVING count(salary) >= 10
