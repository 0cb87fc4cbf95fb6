SELECT row_number() OVER (ORDER BY avg(salary) DESC, language)::INT AS place, language, count(*) AS n,
  avg(salary) AS avg_salary, stddev_samp(salary) AS sd_salary
FROM (SELECT unnest(languages) AS language, salary FROM typed WHERE salary IS NOT NULL)
GROUP BY language HAVING count(*) >= 10
