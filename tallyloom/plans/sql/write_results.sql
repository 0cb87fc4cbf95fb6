SELECT row_number() OVER (ORDER BY avg_salary DESC, country) AS place, country, avg_salary FROM min_group_size
