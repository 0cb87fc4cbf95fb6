SELECT response_id, wave, country, salary,
  quantile_cont(salary, 0.25) OVER peers AS q1, quantile_cont(salary, 0.75) OVER peers AS q3,
  CASE WHEN salary < q1 - 1.5 * (q3 - q1) THEN 'low' WHEN salary > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
FROM typed_once WHERE country <> 'NA' AND salary IS NOT NULL
WINDOW peers AS (PARTITION BY wave, country)
QUALIFY count(*) OVER peers >= 10 AND side IS NOT NULL
