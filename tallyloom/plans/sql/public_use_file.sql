-- shown is the number of background answers that a row keeps; each step pools the rows still without one.
WITH step4 AS (
  SELECT *, CASE WHEN count(*) OVER (PARTITION BY wave, country, professional, education) >= 10 THEN 4 END AS shown
  FROM (
    SELECT wave, coalesce(country, 'NA') AS country, coalesce(professional, 'NA') AS professional,
      coalesce(education, 'NA') AS education, salary
    FROM typed_once
  )
), step3 AS (
  SELECT * REPLACE (coalesce(
    shown, CASE WHEN count(*) OVER (PARTITION BY shown, wave, country, professional) >= 10 THEN 3 END) AS shown)
  FROM step4
), step2 AS (
  SELECT * REPLACE (coalesce(
    shown, CASE WHEN count(*) OVER (PARTITION BY shown, wave, country) >= 10 THEN 2 END) AS shown)
  FROM step3
), step1 AS (
  SELECT * REPLACE (coalesce(shown, CASE WHEN count(*) OVER (PARTITION BY shown, wave) >= 10 THEN 1 END) AS shown)
  FROM step2
)
SELECT CASE WHEN shown >= 1 THEN wave END AS wave, CASE WHEN shown >= 2 THEN country END AS country,
  CASE WHEN shown >= 3 THEN professional END AS professional, CASE WHEN shown >= 4 THEN education END AS education,
  CASE WHEN salary >= 0 AND count(*) OVER (PARTITION BY shown) >= 10
    THEN (floor(least(salary, 300000) / 10000) * 10000)::INT END AS salary_band
FROM step1
