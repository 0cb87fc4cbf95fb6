SELECT file_name, line_no, sum(count(*)) OVER (PARTITION BY file_name, line_no)::INT AS n_rated,
  cell::INT AS rating, count(*)::INT AS n_same, n_same >= 0.75 * n_rated AS flagged
FROM record_cells WHERE kind = 'rating' AND cell IN ('1', '2', '3', '4', '5')
GROUP BY file_name, line_no, cell
QUALIFY n_rated >= 5 AND row_number() OVER (PARTITION BY file_name, line_no ORDER BY count(*) DESC, cell DESC) = 1
