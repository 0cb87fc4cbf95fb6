SELECT row_number() OVER (ORDER BY mentions DESC, language) AS place, * FROM count_values
