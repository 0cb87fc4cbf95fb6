SELECT array_to_string(languages, ';') AS stack, len(languages)::INT AS n_languages, count(*) AS n,
  count(salary) AS n_salaries, CASE WHEN count(salary) >= 10 THEN avg(salary) END AS avg_salary
FROM typed WHERE len(languages) > 0
GROUP BY languages HAVING count(*) >= 10
