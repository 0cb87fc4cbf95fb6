SELECT row_number() OVER (ORDER BY language) AS place, * FROM count_values
