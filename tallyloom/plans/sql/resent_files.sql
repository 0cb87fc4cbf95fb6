SELECT file_name, source_file, count(*) AS n_shared, sum(count(*)) OVER (PARTITION BY file_name)::BIGINT AS n_records
FROM (
  SELECT DISTINCT line, file_name,
    first_value(file_name) OVER (PARTITION BY line ORDER BY landed_at, file_name) AS source_file
  FROM records
)
GROUP BY file_name, source_file
QUALIFY file_name <> source_file AND 2 * n_shared >= n_records
