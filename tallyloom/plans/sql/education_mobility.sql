SELECT parents_education, education, count(*) AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY parents_education) AS share,
  count(salary) AS n_salaries, CASE WHEN count(salary) >= 10 THEN avg(salary) END AS avg_salary
FROM typed WHERE parents_education <> 'NA' AND education <> 'NA'
GROUP BY parents_education, education
