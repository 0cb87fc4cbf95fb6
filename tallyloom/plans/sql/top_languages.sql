SELECT row_number() OVER (ORDER BY count(*) DESC, item)::INT AS place, item AS language, count(*) AS mentions
FROM record_mentions WHERE question = 'languages'
GROUP BY item QUALIFY place <= 20
