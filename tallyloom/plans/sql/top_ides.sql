SELECT row_number() OVER (ORDER BY count(*) DESC, item)::INT AS place, item AS ide, count(*) AS mentions
FROM record_mentions WHERE question = 'ides'
GROUP BY item QUALIFY place <= 10
