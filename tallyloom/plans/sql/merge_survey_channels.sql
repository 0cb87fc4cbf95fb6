SELECT channel, source_id, wave,
  nullif(answers[1], 'NA') AS professional, nullif(answers[2], 'NA') AS country,
  nullif(answers[3], 'NA') AS education, nullif(answers[4], 'NA') AS major, nullif(answers[5], 'NA') AS languages,
  nullif(answers[6], 'NA') AS ides, nullif(answers[7], 'NA') AS parents_education, salary
FROM (
  SELECT 'csv' AS channel, file_name || ':' || line_no AS source_id,
    year(make_timestamp(epoch_us(landed_at)))::INT AS wave,
    list_select(trimmed, [2, 4, 7, 8, 89, 97, 147]) AS answers, salary
  FROM records
  QUALIFY row_number() OVER (PARTITION BY line ORDER BY landed_at, file_name, line_no) = 1
  UNION ALL
  SELECT 'online', response_id::VARCHAR, wave,
    list_transform(
      [professional, country, education, major, raw.languages, raw.ides, parents_education],
      lambda a: regexp_replace(a, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
    salary
  FROM latest
)
