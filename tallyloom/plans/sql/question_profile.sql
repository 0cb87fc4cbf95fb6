SELECT f.field_name,
  count(*) FILTER (cell NOT IN ('', 'NA')) AS n_answered,
  count(*) FILTER (cell = 'NA') AS n_missing,
  count(*) FILTER (cell = '') AS n_empty,
  count(DISTINCT cell) FILTER (cell NOT IN ('', 'NA')) AS n_distinct,
  (max(length(cell)) FILTER (cell NOT IN ('', 'NA')))::INT AS max_length
FROM survey_fields f LEFT JOIN record_cells c ON c.field_name = f.field_name
GROUP BY f.field_name
