-- One row per answer of a record; a list has one for each item.
SELECT file_name, line_no, field_name, kind,
  generate_subscripts(kept, 1)::INT AS item_no, unnest(kept) AS answer
FROM (
  SELECT *,
    list_filter(
      list_transform(
        CASE WHEN kind = 'multi' THEN string_split(cell, ';') ELSE [cell] END,
        lambda i: regexp_replace(i, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
      lambda i: i NOT IN ('', 'NA')) AS kept
  FROM record_cells
)
