SELECT * EXCLUDE (file_name, line_no) FROM load_survey_table
