-- First test (smallest test_id) of each identical measurement; missing equals missing.
SELECT test_id, Source, Cement, Slag, FlyAsh, Water, Superplasticizer, CoarseAggregate, FineAggregate, Age, Strength
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY
      CASE WHEN isnan(Cement) THEN NULL ELSE Cement END, CASE WHEN isnan(Slag) THEN NULL ELSE Slag END,
      CASE WHEN isnan(FlyAsh) THEN NULL ELSE FlyAsh END, CASE WHEN isnan(Water) THEN NULL ELSE Water END,
      CASE WHEN isnan(Superplasticizer) THEN NULL ELSE Superplasticizer END,
      CASE WHEN isnan(CoarseAggregate) THEN NULL ELSE CoarseAggregate END,
      CASE WHEN isnan(FineAggregate) THEN NULL ELSE FineAggregate END, CASE WHEN isnan(Age) THEN NULL ELSE Age END,
      CASE WHEN isnan(Strength) THEN NULL ELSE Strength END
    ORDER BY test_id) AS rn
  FROM mix_tests)
WHERE rn = 1
