-- Raw cell text of every mapped header (Serial_No excluded) and its parsed number.
WITH e AS (SELECT file_id, line_no, unnest(map_entries(fields)) AS ent FROM raw_records),
k AS (
  SELECT file_id, line_no, ent['key'] AS raw_header, ent['value'] AS raw_text,
    lower(regexp_replace(
      regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(ent['key'], '[\r\n]', ' ', 'g'), '\([^)]*\)', '', 'g'),
        '\[\w+\]', '', 'g'), 'mpa', '', 'gi'), 'megapascals', '', 'gi'), '[,;.]', '', 'g'),
      '\s+', '', 'g')) AS key
  FROM e
),
a AS (
  SELECT * FROM (VALUES
    ('cement', 'Cement'), ('blastfurnaceslag', 'Slag'), ('ggbs', 'Slag'), ('flyash', 'FlyAsh'), ('water', 'Water'),
    ('superplasticizer', 'Superplasticizer'), ('sp', 'Superplasticizer'), ('coarseaggregate', 'CoarseAggregate'),
    ('fineaggregate', 'FineAggregate'), ('sand', 'FineAggregate'), ('age', 'Age'),
    ('concretecompressivestrength', 'Strength'), ('cs', 'Strength'), ('mk', 'MK'), ('tcm', 'TCM'),
    ('watertcm', 'Water_TCM_Ratio'), ('vma', 'VMA'), ('nca20down', 'NCA_20_DOWN'), ('nca10down', 'NCA_10_DOWN'),
    ('rca20down', 'RCA_20_Down'), ('rca10down', 'RCA_10_DOWN'), ('serialno', 'Serial_No'),
    ('slag', 'Slag'), ('strength', 'Strength'), ('water_tcm_ratio', 'Water_TCM_Ratio'), ('nca_20_down', 'NCA_20_DOWN'),
    ('nca_10_down', 'NCA_10_DOWN'), ('rca_20_down', 'RCA_20_Down'), ('rca_10_down', 'RCA_10_DOWN'), ('serial_no', 'Serial_No')
  ) t(key, canonical)
)
SELECT k.file_id, k.line_no, a.canonical, k.raw_text,
  CASE WHEN regexp_full_match(k.raw_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
    THEN TRY_CAST(regexp_replace(k.raw_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM k JOIN a USING (key)
WHERE a.canonical <> 'Serial_No'
