WITH sides AS (
  SELECT country, raw.major IN (SELECT major FROM computing_majors) AS computing,
    count(*) AS n, avg(salary) AS mean, var_samp(salary) AS variance, min(salary) < max(salary) AS varies
  FROM typed
  WHERE raw.professional = 'Professional developer' AND country <> 'NA' AND major <> 'NA' AND salary IS NOT NULL
  GROUP BY 1, 2 HAVING count(*) >= 10
)
SELECT country, a.n AS n_cs, b.n AS n_other, a.mean AS avg_cs, b.mean AS avg_other,
  CASE WHEN a.varies OR b.varies THEN (a.mean - b.mean) / sqrt(a.variance / a.n + b.variance / b.n) END AS t_value
FROM sides a JOIN sides b USING (country)
WHERE a.computing AND NOT b.computing
