SELECT item AS language, count(*) AS mentions FROM list_mentions WHERE question = 'languages' GROUP BY item
