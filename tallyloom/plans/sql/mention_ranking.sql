SELECT question, item, count(*) AS mentions, row_number() OVER ranking AS place,
  sum(count(*)) OVER ranking / sum(count(*)) OVER (PARTITION BY question) AS cumulative_share
FROM list_mentions GROUP BY question, item
WINDOW ranking AS (PARTITION BY question ORDER BY count(*) DESC, item)
