-- Model-style name of every distinct raw header.
WITH h AS (SELECT DISTINCT unnest(map_keys(fields)) AS raw_header FROM raw_records)
SELECT raw_header,
  CASE WHEN contains(raw_header, '_')
    THEN array_to_string(list_transform(string_split(lower(raw_header), '_'), lambda p: upper(p[1:1]) || p[2:]), '')
    ELSE upper(raw_header[1:1]) || raw_header[2:] END AS camel
FROM h
