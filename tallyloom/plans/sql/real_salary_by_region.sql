SELECT wave, world_region, count(*) AS n, avg(salary) AS avg_salary, count(real_salary) AS n_priced,
  CASE WHEN count(real_salary) >= 10 THEN avg(real_salary) END AS avg_real_salary
FROM (
  SELECT wave, coalesce(world_region, 'unknown') AS world_region, salary,
    CASE WHEN isfinite(price_level) AND price_level > 0 THEN salary / price_level END AS real_salary
  FROM typed t LEFT JOIN country_profiles p ON p.country = nullif(t.country, 'NA')
  WHERE salary IS NOT NULL
)
GROUP BY wave, world_region HAVING count(*) >= 10
