SELECT wave, question, row_number() OVER (PARTITION BY wave, question ORDER BY count(*) DESC, item)::INT AS place,
  item, count(*) AS mentions
FROM list_mentions GROUP BY wave, question, item
QUALIFY place <= CASE question WHEN 'ides' THEN 10 WHEN 'languages' THEN 20 END
