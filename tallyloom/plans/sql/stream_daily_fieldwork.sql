SELECT make_timestamp(epoch_us(coalesce(submitted_at, received_at)))::DATE AS day,
  coalesce(country, 'NA') AS country, count(*) AS n_responses,
  count(*) FILTER (epoch_us(received_at) - epoch_us(submitted_at) > 48 * 3600 * 1e6) AS n_late,
  count(salary) AS n_salaries
FROM typed_once GROUP BY 1, 2
