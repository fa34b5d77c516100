-- File name from the Content-Disposition header, the URL tail or the source base; format from suffix or content type.
WITH n AS (
  SELECT f.file_id, f.source_name, f.content_type,
    coalesce(
      nullif(CASE WHEN f.content_disposition LIKE '%filename="%' THEN split_part(split_part(f.content_disposition, 'filename="', 2), '"', 1)
        ELSE trim(split_part(split_part(f.content_disposition, 'filename=', 2), ';', 1)) END, ''),
      CASE WHEN len(split(split_part(f.url, '?', 1), '/')) > 3 THEN nullif(split(split_part(f.url, '?', 1), '/')[-1], '') END,
      s.base || '.bin') AS file_name
  FROM landed_files f LEFT JOIN lab_sources s USING (source_name)
)
SELECT file_id, source_name, file_name,
  CASE
    WHEN lower(file_name) LIKE '%.csv' THEN 'csv'
    WHEN lower(file_name) LIKE '%.xlsx' THEN 'xlsx'
    WHEN lower(file_name) LIKE '%.xls' THEN 'xls'
    WHEN lower(file_name) LIKE '%.zip' THEN 'zip'
    WHEN lower(file_name) LIKE '%.pdf' THEN 'pdf'
    WHEN contains(lower(coalesce(content_type, '')), 'zip') THEN 'zip'
    WHEN contains(lower(coalesce(content_type, '')), 'pdf') THEN 'pdf'
    WHEN contains(lower(coalesce(content_type, '')), 'excel') OR contains(lower(coalesce(content_type, '')), 'spreadsheet') THEN 'xlsx'
    WHEN contains(lower(coalesce(content_type, '')), 'csv') OR contains(lower(coalesce(content_type, '')), 'text/plain') THEN 'csv'
    ELSE 'unknown' END AS format
FROM n
