WITH held AS (SELECT wave, unnest(languages) AS language FROM typed),
waves AS (SELECT wave, count(*) AS base FROM typed WHERE len(languages) > 0 GROUP BY wave),
established AS (SELECT language FROM held GROUP BY language HAVING count(*) >= 10),
series AS (
  SELECT language, wave, coalesce(n, 0) AS users, coalesce(n, 0) / base AS share
  FROM (SELECT language, unnest((SELECT list(wave) FROM waves)) AS wave FROM established)
  JOIN waves USING (wave)
  LEFT JOIN (SELECT wave, language, count(*) AS n FROM held GROUP BY ALL) USING (wave, language)
)
SELECT *, rank() OVER (PARTITION BY wave ORDER BY users DESC)::INT AS place,
  share - lag(share) OVER (PARTITION BY language ORDER BY wave) AS share_change
FROM series
