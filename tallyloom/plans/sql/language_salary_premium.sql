WITH compared AS (
  SELECT languages, salary / exp(avg(ln(salary)) OVER peers) AS relative_pay
  FROM typed WHERE country <> 'NA' AND salary > 0
  WINDOW peers AS (PARTITION BY wave, country)
  QUALIFY count(*) OVER peers >= 10
)
SELECT language, count(*) AS n, exp(avg(ln(relative_pay))) AS pay_ratio
FROM (SELECT unnest(languages) AS language, relative_pay FROM compared)
GROUP BY language HAVING count(*) >= 10
