SELECT wave, language,
  count(*) FILTER (list_contains(earlier, language) AND list_contains(later, language)) AS kept,
  count(*) FILTER (NOT list_contains(later, language)) AS dropped,
  count(*) FILTER (NOT list_contains(earlier, language)) AS adopted
FROM (
  SELECT b.wave, a.languages AS earlier, b.languages AS later,
    unnest(list_distinct(a.languages || b.languages)) AS language
  FROM latest a JOIN latest b ON b.respondent_id = a.respondent_id AND b.wave = a.wave + 1
  WHERE len(a.languages) > 0 AND len(b.languages) > 0
)
GROUP BY wave, language
