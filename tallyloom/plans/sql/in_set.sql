SELECT response_id, major, coalesce(major IN (SELECT major FROM computing_majors), false) AS computing_major
FROM survey_responses
