SELECT country, n, sum((2 * place - n - 1) * salary) / (n * sum(salary)) AS gini,
  sum(least(greatest(place - 0.9 * n, 0), 1) * salary) / sum(salary) AS top_tenth_share
FROM (
  SELECT country, salary, row_number() OVER (PARTITION BY country ORDER BY salary) AS place,
    count(*) OVER (PARTITION BY country) AS n
  FROM typed WHERE country <> 'NA' AND salary > 0
)
WHERE n >= 10 GROUP BY country, n
