-- The trimmed text of each codebook field in each record; empty where the line ends before it.
SELECT c.*, f.field_name, f.kind
FROM (
  SELECT file_name, line_no, cohort, generate_subscripts(texts, 1) - 1 AS field_no, unnest(texts) AS cell
  FROM (
    SELECT file_name, line_no, trimmed[2] AS cohort,
      list_resize(trimmed, (SELECT max(field_no) + 1 FROM survey_fields), '') AS texts
    FROM records
  )
) c
JOIN survey_fields f USING (field_no)
