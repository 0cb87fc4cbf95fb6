-- Each response once.
SELECT DISTINCT ON (response_id) * FROM typed
