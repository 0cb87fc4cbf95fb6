SELECT file_name, line_no, count(*) OVER copies AS n_copies, count(DISTINCT file_name) OVER copies AS n_files
FROM records
WINDOW copies AS (PARTITION BY line)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY landed_at, file_name, line_no) = 1
