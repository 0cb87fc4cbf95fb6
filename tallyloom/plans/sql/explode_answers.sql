SELECT DISTINCT response_id, question, item_no, item FROM list_mentions WHERE question IN ('languages', 'ides')
