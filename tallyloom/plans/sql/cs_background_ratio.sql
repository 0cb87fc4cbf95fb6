SELECT 'CSBG ratio' AS label, avg((cells[8] IN (SELECT major FROM computing_majors))::INT) AS ratio
FROM records WHERE cells[2] = 'Professional developer'
HAVING count(*) > 0
