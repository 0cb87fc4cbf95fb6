-- Each respondent's last response of a wave, and all anonymous ones.
SELECT * FROM typed_once
QUALIFY respondent_id IS NULL
  OR row_number() OVER (PARTITION BY respondent_id, wave ORDER BY received_at DESC, response_id DESC) = 1
