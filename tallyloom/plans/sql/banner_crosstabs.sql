SELECT *, n / sum(n) OVER (PARTITION BY field_name, cohort) AS share,
  share / (sum(n) OVER (PARTITION BY field_name, answer) / sum(n) OVER (PARTITION BY field_name)) AS lift
FROM banner_counts
