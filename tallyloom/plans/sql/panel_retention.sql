WITH firsts AS (
  SELECT respondent_id, min(wave) AS first_wave, list(wave) AS answered
  FROM survey_responses WHERE respondent_id IS NOT NULL GROUP BY respondent_id
)
SELECT first_wave, wave, count(*) FILTER (list_contains(answered, wave)) AS accounts, accounts / count(*) AS retention
FROM firsts JOIN (SELECT DISTINCT wave FROM survey_responses) ON wave >= first_wave
GROUP BY first_wave, wave
