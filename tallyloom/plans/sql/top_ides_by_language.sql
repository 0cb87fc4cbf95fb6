WITH held AS (
  SELECT *, count(*) OVER (PARTITION BY language) AS base
  FROM (SELECT unnest(languages) AS language, ides FROM typed WHERE len(ides) > 0)
)
SELECT language, row_number() OVER (PARTITION BY language ORDER BY count(*) DESC, ide)::INT AS place,
  ide, count(*) AS users, base, count(*) / base AS share
FROM (SELECT language, base, unnest(ides) AS ide FROM held WHERE base >= 10)
GROUP BY language, ide, base QUALIFY place <= 10
