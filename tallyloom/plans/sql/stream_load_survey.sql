SELECT * FROM load_survey_table
