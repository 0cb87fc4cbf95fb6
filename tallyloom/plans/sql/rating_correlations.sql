WITH rated AS (
  SELECT file_name, line_no, field_name, TRY_CAST(cell AS INT) AS rating
  FROM record_cells WHERE kind = 'rating' AND cell IN ('1', '2', '3', '4', '5')
), measured AS (
  SELECT a.field_name AS field_a, b.field_name AS field_b, count(*) AS n,
    CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
         THEN corr(a.rating, b.rating) END AS correlation
  FROM rated a JOIN rated b USING (file_name, line_no) GROUP BY 1, 2
)
SELECT a.field_name AS field_a, b.field_name AS field_b, coalesce(n, 0) AS n, correlation
FROM survey_fields a
JOIN survey_fields b ON (a.field_no, a.field_name) < (b.field_no, b.field_name)
LEFT JOIN measured m ON m.field_a = a.field_name AND m.field_b = b.field_name
WHERE a.kind = 'rating' AND b.kind = 'rating'
