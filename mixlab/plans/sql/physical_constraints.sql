-- Negative quantities to missing, required cement, water and age, zero strength for impossible mixes.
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
), n AS (
  SELECT test_id, Source,
    CASE WHEN Cement >= 0 THEN Cement END AS Cement, CASE WHEN Slag >= 0 THEN Slag END AS Slag,
    CASE WHEN FlyAsh >= 0 THEN FlyAsh END AS FlyAsh, CASE WHEN Water >= 0 THEN Water END AS Water,
    CASE WHEN Superplasticizer >= 0 THEN Superplasticizer END AS Superplasticizer,
    CASE WHEN CoarseAggregate >= 0 THEN CoarseAggregate END AS CoarseAggregate,
    CASE WHEN FineAggregate >= 0 THEN FineAggregate END AS FineAggregate,
    CASE WHEN Age >= 0 THEN Age END AS Age, Strength
  FROM m
), z AS (
  SELECT test_id, Source, Cement, Slag, FlyAsh, Water, Superplasticizer, CoarseAggregate, FineAggregate, Age,
    CASE WHEN Cement = 0 OR Water = 0 OR Age = 0 THEN 0.0 ELSE Strength END AS Strength
  FROM n WHERE Cement IS NOT NULL AND Water IS NOT NULL AND Age IS NOT NULL
)
SELECT * FROM z WHERE Strength IS NOT NULL
