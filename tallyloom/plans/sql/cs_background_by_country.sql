WITH shares AS (
  SELECT wave, country, count(*) FILTER (raw.major IN (SELECT major FROM computing_majors)) AS matched,
    count(*) AS total, matched / total AS ratio
  FROM typed WHERE raw.professional = 'Professional developer' AND country <> 'NA'
  GROUP BY wave, country HAVING count(*) >= 10
), intervals AS (
  SELECT *, (ratio + 1.96 ** 2 / (2 * total)) / (1 + 1.96 ** 2 / total) AS centre,
    1.96 * sqrt(ratio * (1 - ratio) / total + 1.96 ** 2 / (4 * total ** 2)) / (1 + 1.96 ** 2 / total) AS radius
  FROM shares
)
SELECT * EXCLUDE (centre, radius),
  CASE WHEN matched = 0 THEN 0 ELSE centre - radius END AS low, centre + radius AS high
FROM intervals
