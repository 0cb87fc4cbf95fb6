SELECT file_name, count(*) AS n_lines,
  count(*) FILTER (status = 'ok') AS n_ok,
  count(*) FILTER (status = 'header') AS n_header,
  count(*) FILTER (status = 'blank') AS n_blank,
  count(*) FILTER (status = 'bad_quoting') AS n_bad_quoting,
  count(*) FILTER (status = 'too_short') AS n_too_short,
  count(*) FILTER (status = 'too_long') AS n_too_long,
  count(*) FILTER (status = 'bad_salary') AS n_bad_salary,
  min(line_no) FILTER (status NOT IN ('ok', 'header')) AS first_bad_line,
  first_bad_line IS NULL AS passed
FROM parsed_lines GROUP BY file_name
