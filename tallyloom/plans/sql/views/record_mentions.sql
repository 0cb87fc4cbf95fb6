-- One row per mention in the two tool lists of each record.
SELECT question,
  regexp_replace(unnest(string_split(rtrim(written, ';'), ';')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
FROM (SELECT unnest(['languages', 'ides']) AS question, unnest([cells[89], cells[97]]) AS written FROM records)
WHERE written <> 'NA' AND NOT regexp_full_match(written, ';+')
