-- The lines that hold a respondent.
SELECT * FROM parsed_lines WHERE status NOT IN ('blank', 'bad_quoting', 'header')
