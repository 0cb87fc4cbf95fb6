SELECT country, n, quantile_cont(salary, 0.1) AS p10, quantile_cont(salary, 0.25) AS p25,
  quantile_cont(salary, 0.5) AS p50, quantile_cont(salary, 0.75) AS p75, quantile_cont(salary, 0.9) AS p90,
  avg(salary) FILTER (place > n // 20 AND place <= n - n // 20) AS trimmed_mean
FROM (
  SELECT country, salary, row_number() OVER (PARTITION BY country ORDER BY salary) AS place,
    count(*) OVER (PARTITION BY country) AS n
  FROM typed WHERE country <> 'NA' AND salary IS NOT NULL
)
WHERE n >= 10 GROUP BY country, n
