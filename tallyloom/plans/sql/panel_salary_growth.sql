SELECT b.wave, b.country, count(*) AS n, count(*) FILTER (b.salary > a.salary) AS n_raised,
  median(b.salary / a.salary) AS median_ratio
FROM latest a JOIN latest b ON b.respondent_id = a.respondent_id AND b.wave = a.wave + 1 AND b.country = a.country
WHERE a.country <> 'NA' AND a.salary > 0 AND b.salary > 0
GROUP BY b.wave, b.country HAVING count(*) >= 10
