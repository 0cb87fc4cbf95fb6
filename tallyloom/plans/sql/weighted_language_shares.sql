WITH weighted AS (
  SELECT wave, languages, developers / count(*) OVER (PARTITION BY wave, country) AS weight
  FROM typed JOIN population_margins ON field_name = 'country' AND choice = country
  WHERE developers > 0 AND country <> 'NA' AND len(languages) > 0
), waves AS (
  SELECT wave, count(*) AS base, sum(weight) AS base_weight FROM weighted GROUP BY wave
)
SELECT wave, language, count(*) AS users, count(*) / base AS share, sum(weight) / base_weight AS weighted_share
FROM (SELECT wave, weight, unnest(languages) AS language FROM weighted) JOIN waves USING (wave)
GROUP BY wave, language, base, base_weight HAVING count(*) >= 10
