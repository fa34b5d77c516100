-- Per-row input validation including the water to cement ratio cap.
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
SELECT test_id, len(e) = 0 AS valid, e AS errors FROM (
  SELECT test_id, list_filter([
    CASE WHEN Cement <= 0 THEN 'cement_nonpositive' END,
    CASE WHEN Water <= 0 THEN 'water_nonpositive' END,
    CASE WHEN Slag < 0 THEN 'slag_negative' END,
    CASE WHEN FlyAsh < 0 THEN 'flyash_negative' END,
    CASE WHEN Superplasticizer < 0 THEN 'superplasticizer_negative' END,
    CASE WHEN CoarseAggregate < 0 THEN 'coarseaggregate_negative' END,
    CASE WHEN FineAggregate < 0 THEN 'fineaggregate_negative' END,
    CASE WHEN Age < 1 THEN 'age_below_1' END,
    CASE WHEN Cement > 0 AND Water / Cement > 1 THEN 'wc_above_1' END], lambda x: x IS NOT NULL) AS e
  FROM m)
