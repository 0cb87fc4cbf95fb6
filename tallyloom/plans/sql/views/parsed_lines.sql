-- Every line with its fields (verbatim and trimmed, counted from 1), its salary and its status.
WITH split AS (
  SELECT *,
    list_transform(
      regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
      lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
    ) AS written
  FROM survey_lines
), padded AS (
  SELECT * EXCLUDE (written), len(written) AS n_fields,
    list_resize(written, greatest(len(written), 154), '') AS cells
  FROM split
), cleaned AS (
  SELECT *, list_transform(cells, lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS trimmed
  FROM padded
)
SELECT *,
  CASE WHEN regexp_full_match(trimmed[153], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(trimmed[153] AS DOUBLE)) THEN TRY_CAST(trimmed[153] AS DOUBLE) END AS salary,
  CASE WHEN regexp_full_match(line, '[\x00-\x20]*') THEN 'blank'
       WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'bad_quoting'
       WHEN trimmed[153] = 'Salary' OR trimmed[147] = 'HighestEducationParents' THEN 'header'
       WHEN n_fields < 154 THEN 'too_short'
       WHEN n_fields > 154 THEN 'too_long'
       WHEN trimmed[153] <> 'NA' AND salary IS NULL THEN 'bad_salary'
       ELSE 'ok' END AS status
FROM cleaned
