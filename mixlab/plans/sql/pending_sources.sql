-- Catalogue sources without any successfully fetched file.
SELECT source_name, url, source_rank, 'missing' AS reason FROM lab_sources s
WHERE NOT EXISTS (SELECT 1 FROM landed_files f WHERE f.source_name = s.source_name AND f.http_status = 200)
