-- A line is readable if its fields, each with its comma, add up to all of it.
SELECT file_name, line_no,
  CASE WHEN array_to_string(written, ',') = line THEN list_transform(written, lambda f:
    CASE WHEN starts_with(f, '"') THEN regexp_replace(f[2:-2], '"(")|\\(["\\])', '\1\2', 'g') ELSE f END)
  END AS cells
FROM (
  SELECT *, regexp_extract_all(line || ',', '(?s)("(?:[^"\\]|""|\\.)*"|[^",]*),', 1) AS written
  FROM survey_lines WHERE regexp_matches(line, '[^\x00-\x20]')
)
