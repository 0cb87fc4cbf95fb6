SELECT response_id, salary,
  (rank() OVER world - 1 + count(*) OVER world) / 2 / count(*) OVER (PARTITION BY wave) AS world_percentile,
  CASE WHEN country <> 'NA' AND count(*) OVER (PARTITION BY wave, country) >= 10
       THEN (rank() OVER home - 1 + count(*) OVER home) / 2 / count(*) OVER (PARTITION BY wave, country)
  END AS country_percentile
FROM typed_once WHERE salary IS NOT NULL
WINDOW world AS (PARTITION BY wave ORDER BY salary), home AS (PARTITION BY wave, country ORDER BY salary)
