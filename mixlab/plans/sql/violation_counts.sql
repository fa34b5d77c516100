-- Rows breaking each input range rule, plus the rows breaking any.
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
), c AS (
  SELECT
    count(*) FILTER (WHERE Cement <= 0) AS cement_nonpositive,
    count(*) FILTER (WHERE Water <= 0) AS water_nonpositive,
    count(*) FILTER (WHERE Age < 1) AS age_below_1,
    count(*) FILTER (WHERE Slag < 0) AS slag_negative,
    count(*) FILTER (WHERE FlyAsh < 0) AS flyash_negative,
    count(*) FILTER (WHERE Superplasticizer < 0) AS superplasticizer_negative,
    count(*) FILTER (WHERE CoarseAggregate < 0) AS coarseaggregate_negative,
    count(*) FILTER (WHERE FineAggregate < 0) AS fineaggregate_negative,
    count(*) FILTER (WHERE coalesce(Cement <= 0 OR Water <= 0 OR Age < 1 OR Slag < 0 OR FlyAsh < 0
      OR Superplasticizer < 0 OR CoarseAggregate < 0 OR FineAggregate < 0, false)) AS "any"
  FROM m
), u AS (
  UNPIVOT c ON cement_nonpositive, water_nonpositive, age_below_1, slag_negative, flyash_negative,
    superplasticizer_negative, coarseaggregate_negative, fineaggregate_negative, "any"
  INTO NAME rule VALUE violations
)
SELECT rule, CAST(violations AS BIGINT) AS violations, (SELECT "any" = 0 FROM c) AS batch_ok
FROM u WHERE violations > 0 OR rule = 'any'
