-- Scoring-time derived features: missing binder terms count as zero.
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
SELECT test_id,
  CASE WHEN Cement = 0 OR isinf(Water / Cement) THEN NULL ELSE Water / Cement END AS Water_Cement_Ratio,
  coalesce(Cement, 0) + coalesce(Slag, 0) + coalesce(FlyAsh, 0) AS Binder,
  CASE WHEN CoarseAggregate = 0 OR isinf(FineAggregate / CoarseAggregate) THEN NULL ELSE FineAggregate / CoarseAggregate END AS Fine_to_Coarse_Ratio,
  coalesce(Cement, 0) + coalesce(Slag, 0) + coalesce(FlyAsh, 0) + coalesce(Water, 0) + coalesce(Superplasticizer, 0)
    + coalesce(CoarseAggregate, 0) + coalesce(FineAggregate, 0) AS Total_Material_Mass
FROM m
