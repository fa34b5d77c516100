-- Mixes without cement or water are invalid for prediction.
WITH m AS (
  SELECT test_id, Source,
    CASE WHEN isnan(Cement) THEN NULL ELSE Cement END AS Cement,
    CASE WHEN isnan(Slag) THEN NULL ELSE Slag END AS Slag,
    CASE WHEN isnan(FlyAsh) THEN NULL ELSE FlyAsh END AS FlyAsh,
    CASE WHEN isnan(Water) THEN NULL ELSE Water END AS Water,
    CASE WHEN isnan(Superplasticizer) THEN NULL ELSE Superplasticizer END AS Superplasticizer,
    CASE WHEN isnan(CoarseAggregate) THEN NULL ELSE CoarseAggregate END AS CoarseAggregate,
    CASE WHEN isnan(FineAggregate) THEN NULL ELSE FineAggregate END AS FineAggregate,
    CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
    CASE WHEN isnan(Strength) THEN NULL ELSE Strength END AS Strength
  FROM mix_tests
)
SELECT test_id, len(crit) = 0 AS valid, crit AS critical FROM (
  SELECT test_id, list_filter([CASE WHEN Cement <= 0 THEN 'invalid_cement' END,
                               CASE WHEN Water <= 0 THEN 'invalid_water' END], lambda x: x IS NOT NULL) AS crit
  FROM m)
