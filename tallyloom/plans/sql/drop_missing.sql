SELECT response_id, country, salary FROM survey_responses WHERE country <> 'NA' AND salary <> 'NA'
