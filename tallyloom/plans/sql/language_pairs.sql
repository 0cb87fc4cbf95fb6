WITH held AS (SELECT unnest(languages) AS language, languages FROM typed),
singles AS (SELECT language, count(*) AS n FROM held GROUP BY language),
pairs AS (
  SELECT language_a, language_b, count(*) AS n_both
  FROM (SELECT language AS language_a, unnest(languages) AS language_b FROM held)
  WHERE language_a < language_b GROUP BY ALL HAVING count(*) >= 10
)
SELECT pairs.*, a.n AS n_a, b.n AS n_b,
  n_both * (SELECT count(*) FROM typed WHERE len(languages) > 0) / (a.n * b.n) AS lift,
  n_both / (a.n + b.n - n_both) AS jaccard
FROM pairs JOIN singles a ON a.language = language_a JOIN singles b ON b.language = language_b
