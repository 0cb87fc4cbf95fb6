WITH base AS (SELECT languages, wanted_languages FROM typed WHERE len(languages) > 0 AND len(wanted_languages) > 0),
flags AS (
  SELECT language, list_contains(languages, language) AS used, list_contains(wanted_languages, language) AS wanted
  FROM (SELECT *, unnest(list_distinct(languages || wanted_languages)) AS language FROM base)
)
SELECT language, count(*) FILTER (used) AS users, count(*) FILTER (used AND wanted) AS stayers,
  count(*) FILTER (wanted AND NOT used) AS newcomers, stayers / nullif(users, 0) AS loyalty,
  newcomers / nullif((SELECT count(*) FROM base) - users, 0) AS appeal
FROM flags GROUP BY language HAVING count(*) >= 10
