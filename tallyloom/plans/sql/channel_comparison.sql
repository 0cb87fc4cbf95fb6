WITH answers AS (
  SELECT online, unnest(['professional', 'country', 'education', 'major', 'parents_education']) AS question,
    unnest(given) AS answer
  FROM (
    SELECT false AS online, list_select(trimmed, [2, 4, 7, 8, 147]) AS given FROM records
    UNION ALL SELECT true, [professional, country, education, major, parents_education] FROM typed
  )
), counts AS (
  SELECT question, answer, count(*) FILTER (NOT online) AS n_csv, count(*) FILTER (online) AS n_online,
    nullif(sum(n_csv) OVER (PARTITION BY question), 0) AS base_csv,
    nullif(sum(n_online) OVER (PARTITION BY question), 0) AS base_online,
    (n_csv + n_online) / (base_csv + base_online) AS pooled
  FROM answers WHERE answer <> 'NA' GROUP BY question, answer
)
SELECT question, answer, n_csv, n_online, n_csv / base_csv AS csv_share, n_online / base_online AS online_share,
  (online_share - csv_share) / nullif(sqrt(pooled * (1 - pooled) * (1 / base_csv + 1 / base_online)), 0) AS z_value
FROM counts WHERE n_csv + n_online >= 10
