-- Cleaned cell lists (blank cells removed, text tidied) of rows long enough to be data.
WITH c AS (
  SELECT doc, page, table_no, row_no,
    list_transform(list_filter(cells, lambda x: x IS NOT NULL AND x <> ''),
      lambda x: replace(replace(regexp_replace(x, '^\s+|\s+$', '', 'g'), chr(10), ' '), chr(13), ' ')) AS cleaned
  FROM sheet_cells
)
SELECT doc, page, table_no, row_no, cleaned, CAST(len(cleaned) AS INTEGER) AS n_cells FROM c WHERE len(cleaned) >= 15
