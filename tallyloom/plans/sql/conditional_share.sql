SELECT count(*) FILTER (computing_major) AS matched, count(*) AS total, avg(computing_major::INT) AS ratio
FROM in_set HAVING count(*) > 0
