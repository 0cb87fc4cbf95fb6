WITH paid AS (SELECT wave, country, salary FROM typed WHERE country <> 'NA' AND salary IS NOT NULL),
waves AS (SELECT wave, avg(salary) AS mean FROM paid GROUP BY wave),
countries AS (
  SELECT wave, country, avg(salary) AS mean, count(*) / sum(count(*)) OVER (PARTITION BY wave) AS share
  FROM paid GROUP BY wave, country
), effects AS (
  SELECT b.wave, sum((a.share + b.share) / 2 * (b.mean - a.mean)) AS effect
  FROM countries a JOIN countries b ON b.country = a.country AND b.wave = a.wave + 1
  GROUP BY b.wave
)
SELECT b.wave, b.mean AS avg_salary, b.mean - a.mean AS change,
  coalesce(effect, 0) AS pay_effect, change - pay_effect AS mix_effect
FROM waves a JOIN waves b ON b.wave = a.wave + 1 LEFT JOIN effects e ON e.wave = b.wave
