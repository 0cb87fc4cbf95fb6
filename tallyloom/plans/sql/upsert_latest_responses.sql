SELECT response_id, respondent_id, wave, received_at, raw.country AS country, raw.salary AS salary FROM latest
