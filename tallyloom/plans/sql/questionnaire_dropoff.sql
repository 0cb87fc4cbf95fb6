WITH sections AS (
  SELECT row_number() OVER (ORDER BY list(DISTINCT field_no ORDER BY field_no), section_name)::INT AS place,
    section_name
  FROM survey_fields GROUP BY section_name
), answered AS (
  SELECT file_name, line_no, place, max(place) OVER (PARTITION BY file_name, line_no) AS last_place
  FROM record_cells JOIN survey_fields USING (field_name) JOIN sections USING (section_name)
  WHERE cell NOT IN ('', 'NA') GROUP BY file_name, line_no, place
), counts AS (
  SELECT place, section_name, count(last_place) AS n_answered, count(*) FILTER (last_place = place) AS n_stopped
  FROM sections LEFT JOIN answered USING (place) GROUP BY place, section_name
)
SELECT place, section_name, sum(n_stopped) OVER (ORDER BY place DESC)::BIGINT AS n_reached, n_answered, n_stopped
FROM counts WHERE EXISTS (SELECT 1 FROM records)
