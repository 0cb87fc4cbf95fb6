SELECT file_name, line_no, cells[2] AS professional, cells[4] AS country, cells[7] AS education,
  cells[8] AS major, cells[89] AS languages, cells[97] AS ides, cells[147] AS parents_education,
  cells[153] AS salary
FROM records
