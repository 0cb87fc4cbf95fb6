-- Every delivered row with trimmed answers, lists as items and sorted sets, and a numeric salary.
-- raw is the row as it was typed.
WITH split AS (
  SELECT r AS raw, response_id, respondent_id, wave, submitted_at, received_at,
    list_transform(
      [professional, country, education, major, parents_education, salary, languages, ides],
      lambda a: regexp_replace(a, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS texts,
    list_transform(
      [languages, wanted_languages, ides],
      lambda a: list_filter(
        list_transform(
          string_split(coalesce(a, ''), ';'),
          lambda i: regexp_replace(i, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
        lambda i: i NOT IN ('', 'NA'))) AS lists
  FROM survey_responses r
)
SELECT * EXCLUDE (texts, lists),
  texts[1] AS professional, texts[2] AS country, texts[3] AS education, texts[4] AS major,
  texts[5] AS parents_education, texts[6] AS salary_text,
  CASE WHEN regexp_full_match(texts[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(texts[6] AS DOUBLE)) THEN TRY_CAST(texts[6] AS DOUBLE) END AS salary,
  CASE WHEN texts[7] <> 'NA' THEN lists[1] END AS language_items,
  CASE WHEN texts[8] <> 'NA' THEN lists[3] END AS ide_items,
  list_sort(list_distinct(lists[1])) AS languages,
  list_sort(list_distinct(lists[2])) AS wanted_languages,
  list_sort(list_distinct(lists[3])) AS ides
FROM split
