WITH gifts AS (
  SELECT *, CASE WHEN salary IS NOT NULL AND country <> 'NA' AND education <> 'NA'
                 THEN {'id': response_id, 'salary': salary} END AS gift
  FROM typed_once
), donors AS (
  SELECT response_id, salary,
    coalesce(lag(gift IGNORE NULLS) OVER peers, lead(gift IGNORE NULLS) OVER peers) AS donor
  FROM gifts
  WINDOW peers AS (PARTITION BY wave, country, education ORDER BY received_at, response_id)
)
SELECT response_id, coalesce(d.salary, donor.salary) AS salary,
  CASE WHEN d.salary IS NOT NULL THEN 'own' WHEN donor IS NOT NULL THEN 'donor' ELSE 'none' END AS origin,
  CASE WHEN d.salary IS NULL THEN donor.id END AS donor_id
FROM donors d
