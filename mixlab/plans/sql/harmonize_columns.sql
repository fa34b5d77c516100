-- Normalised key and canonical column of every raw header of each landed sheet.
WITH h AS (SELECT DISTINCT file_id, unnest(map_keys(fields)) AS raw_header FROM raw_records),
k AS (
  SELECT file_id, raw_header,
    lower(regexp_replace(
      regexp_replace(
        regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(raw_header, '[\r\n]', ' ', 'g'), '\([^)]*\)', '', 'g'),
        '\[\w+\]', '', 'g'), 'mpa', '', 'gi'), 'megapascals', '', 'gi'), '[,;.]', '', 'g'),
      '\s+', '', 'g')) AS key
  FROM h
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
SELECT k.file_id, k.raw_header, k.key, a.canonical FROM k LEFT JOIN a USING (key)
