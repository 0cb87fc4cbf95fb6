WITH given AS (
  SELECT DISTINCT file_name, line_no, field_name, answer
  FROM record_answers WHERE kind IN ('single', 'multi', 'rating')
), bases AS (
  SELECT field_name, count(DISTINCT (file_name, line_no)) AS base FROM given GROUP BY field_name
)
SELECT field_name, answer, count(*) AS n, base, count(*) / base AS share
FROM given JOIN bases USING (field_name)
GROUP BY field_name, answer, base
