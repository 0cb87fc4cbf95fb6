SELECT file_name, line_no, status AS reason,
  CASE WHEN status NOT IN ('blank', 'bad_quoting') THEN n_fields::INT END AS n_fields, line
FROM parsed_lines WHERE status NOT IN ('ok', 'header')
