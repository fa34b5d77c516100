-- The member to read from each fetched archive: first PDF for pdf-layout sources, else the best table by suffix.
WITH f AS (
  SELECT l.file_id, l.source_name, l.members, s.layout, s.inner_regex
  FROM landed_files l LEFT JOIN lab_sources s USING (source_name)
  WHERE l.members IS NOT NULL AND l.http_status = 200
),
m AS (
  SELECT file_id, source_name, layout, inner_regex, unnest(members) AS member, unnest(range(len(members))) AS pos FROM f
),
r AS (
  SELECT *,
    CASE WHEN lower(member) LIKE '%.csv' THEN 0 WHEN lower(member) LIKE '%.xlsx' THEN 1 WHEN lower(member) LIKE '%.xls' THEN 2 END AS rk
  FROM m
),
c AS (
  SELECT file_id, member, pos, row_number() OVER (PARTITION BY file_id ORDER BY pos) AS o
  FROM r WHERE layout = 'pdf' AND lower(member) LIKE '%.pdf'
  UNION ALL
  SELECT file_id, member, pos, row_number() OVER (PARTITION BY file_id ORDER BY rk, pos) AS o
  FROM r WHERE layout IS DISTINCT FROM 'pdf' AND rk IS NOT NULL AND (inner_regex IS NULL OR regexp_matches(member, inner_regex))
)
SELECT f.file_id, f.source_name, c.member, CAST(c.pos AS INTEGER) AS member_pos
FROM f LEFT JOIN c ON c.file_id = f.file_id AND c.o = 1
