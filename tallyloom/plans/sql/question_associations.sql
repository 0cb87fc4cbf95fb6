WITH cohorts AS (SELECT field_name, cohort, sum(n) AS across FROM banner_counts GROUP BY ALL),
answers AS (SELECT field_name, answer, sum(n) AS down FROM banner_counts GROUP BY ALL),
sizes AS (
  SELECT field_name, sum(n)::BIGINT AS total, count(DISTINCT cohort) AS r, count(DISTINCT answer) AS c
  FROM banner_counts GROUP BY ALL
), grid AS (
  SELECT *, across * down / total AS expected
  FROM sizes JOIN cohorts USING (field_name) JOIN answers USING (field_name)
  LEFT JOIN banner_counts USING (field_name, cohort, answer)
  WHERE r >= 2 AND c >= 2
)
SELECT field_name, total AS n, sum((coalesce(grid.n, 0) - expected) ** 2 / expected) AS chi_square,
  (r - 1) * (c - 1) AS dof, sqrt(chi_square / (total * (least(r, c) - 1))) AS cramers_v
FROM grid GROUP BY field_name, total, r, c
