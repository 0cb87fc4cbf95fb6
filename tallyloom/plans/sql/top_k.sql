SELECT * REPLACE (place::INT AS place) FROM sort_by_value WHERE place <= 3
