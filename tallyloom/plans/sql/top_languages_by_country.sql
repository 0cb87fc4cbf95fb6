SELECT country, row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, item)::INT AS place,
  item AS language, count(*) AS mentions, count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM list_mentions WHERE question = 'languages' AND country <> 'NA'
GROUP BY country, item QUALIFY place <= 20
