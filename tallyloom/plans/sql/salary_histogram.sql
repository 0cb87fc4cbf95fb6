WITH counts AS (
  SELECT country, (least(floor(salary / 10000), 30) * 10000)::INT AS band_start, count(*) AS found
  FROM typed WHERE country <> 'NA' AND salary >= 0 GROUP BY ALL
), grid AS (
  SELECT country, unnest(range(0, 300001, 10000))::INT AS band_start
  FROM counts GROUP BY country HAVING sum(found) >= 10
)
SELECT country, band_start, coalesce(found, 0) AS n,
  sum(n) OVER (PARTITION BY country ORDER BY band_start) / sum(n) OVER (PARTITION BY country) AS cumulative_share
FROM grid LEFT JOIN counts USING (country, band_start)
