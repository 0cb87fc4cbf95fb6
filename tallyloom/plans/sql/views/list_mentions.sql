-- One row per mention in each list of each delivered row.
WITH lists AS (
  SELECT response_id, wave, country,
    unnest(['languages', 'wanted_languages', 'ides']) AS question,
    unnest([raw.languages, raw.wanted_languages, raw.ides]) AS written
  FROM typed
), split AS (
  SELECT *, string_split(rtrim(written, ';'), ';') AS pieces
  FROM lists WHERE written <> 'NA' AND NOT regexp_full_match(written, ';+')
)
SELECT response_id, wave, country, question, generate_subscripts(pieces, 1)::INT AS item_no,
  regexp_replace(unnest(pieces), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
FROM split
