SELECT response_id, country, education, major FROM survey_responses WHERE professional = 'Professional developer'
