-- Cleaned lab tests: de-duplicated, constrained, recycled aggregate zero-filled, outliers removed in sequence.
WITH m AS (
  SELECT test_id, Source, Serial_No,
    CASE WHEN isnan(Cement) THEN NULL ELSE Cement END AS Cement,
    CASE WHEN isnan(Slag) THEN NULL ELSE Slag END AS Slag,
    CASE WHEN isnan(FlyAsh) THEN NULL ELSE FlyAsh END AS FlyAsh,
    CASE WHEN isnan(Water) THEN NULL ELSE Water END AS Water,
    CASE WHEN isnan(Superplasticizer) THEN NULL ELSE Superplasticizer END AS Superplasticizer,
    CASE WHEN isnan(CoarseAggregate) THEN NULL ELSE CoarseAggregate END AS CoarseAggregate,
    CASE WHEN isnan(FineAggregate) THEN NULL ELSE FineAggregate END AS FineAggregate,
    CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age,
    CASE WHEN isnan(Strength) THEN NULL ELSE Strength END AS Strength,
    CASE WHEN isnan(MK) THEN NULL ELSE MK END AS MK,
    CASE WHEN isnan(TCM) THEN NULL ELSE TCM END AS TCM,
    CASE WHEN isnan(Water_TCM_Ratio) THEN NULL ELSE Water_TCM_Ratio END AS Water_TCM_Ratio,
    CASE WHEN isnan(VMA) THEN NULL ELSE VMA END AS VMA,
    CASE WHEN isnan(RCA_20_Down) THEN NULL ELSE RCA_20_Down END AS RCA_20_Down,
    CASE WHEN isnan(RCA_10_DOWN) THEN NULL ELSE RCA_10_DOWN END AS RCA_10_DOWN,
    recorded_at
  FROM mix_tests
), d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Cement, Slag, FlyAsh, Water, Superplasticizer, CoarseAggregate, FineAggregate, Age, Strength ORDER BY test_id) AS rn FROM m)
  WHERE rn = 1
), n AS (
  SELECT test_id, Source, Serial_No,
    CASE WHEN Cement >= 0 THEN Cement END AS Cement,
    CASE WHEN Slag >= 0 THEN Slag END AS Slag,
    CASE WHEN FlyAsh >= 0 THEN FlyAsh END AS FlyAsh,
    CASE WHEN Water >= 0 THEN Water END AS Water,
    CASE WHEN Superplasticizer >= 0 THEN Superplasticizer END AS Superplasticizer,
    CASE WHEN CoarseAggregate >= 0 THEN CoarseAggregate END AS CoarseAggregate,
    CASE WHEN FineAggregate >= 0 THEN FineAggregate END AS FineAggregate,
    CASE WHEN Age >= 0 THEN Age END AS Age,
    Strength, MK, TCM, Water_TCM_Ratio, VMA, RCA_20_Down, RCA_10_DOWN, recorded_at,
    (coalesce(Cement < 0, false) OR coalesce(Slag < 0, false) OR coalesce(FlyAsh < 0, false) OR coalesce(Water < 0, false) OR coalesce(Superplasticizer < 0, false) OR coalesce(CoarseAggregate < 0, false) OR coalesce(FineAggregate < 0, false) OR coalesce(Age < 0, false)) AS changed
  FROM d
), k AS (
  SELECT * EXCLUDE (Strength), Strength AS raw_strength,
    CASE WHEN Cement = 0 OR Water = 0 OR Age = 0 THEN 0.0 ELSE Strength END AS Strength,
    (Cement = 0 OR Water = 0 OR Age = 0) AND (Strength IS NULL OR Strength <> 0) AS zeroed
  FROM n WHERE Cement IS NOT NULL AND Water IS NOT NULL AND Age IS NOT NULL
), p AS (SELECT * FROM k WHERE Strength IS NOT NULL), r AS (
  SELECT * REPLACE (coalesce(RCA_20_Down, 0) AS RCA_20_Down, coalesce(RCA_10_DOWN, 0) AS RCA_10_DOWN) FROM p
), s1 AS MATERIALIZED (
  SELECT r.* FROM r, (SELECT quantile_cont(Cement, 0.25) AS q1, quantile_cont(Cement, 0.75) AS q3 FROM r) q
  WHERE Cement >= q1 - 3 * (q3 - q1) AND Cement <= q3 + 3 * (q3 - q1)
), s2 AS MATERIALIZED (
  SELECT s1.* FROM s1, (SELECT quantile_cont(Slag, 0.25) AS q1, quantile_cont(Slag, 0.75) AS q3 FROM s1) q
  WHERE Slag >= q1 - 3 * (q3 - q1) AND Slag <= q3 + 3 * (q3 - q1)
), s3 AS MATERIALIZED (
  SELECT s2.* FROM s2, (SELECT quantile_cont(FlyAsh, 0.25) AS q1, quantile_cont(FlyAsh, 0.75) AS q3 FROM s2) q
  WHERE FlyAsh >= q1 - 3 * (q3 - q1) AND FlyAsh <= q3 + 3 * (q3 - q1)
), s4 AS MATERIALIZED (
  SELECT s3.* FROM s3, (SELECT quantile_cont(Water, 0.25) AS q1, quantile_cont(Water, 0.75) AS q3 FROM s3) q
  WHERE Water >= q1 - 3 * (q3 - q1) AND Water <= q3 + 3 * (q3 - q1)
), s5 AS MATERIALIZED (
  SELECT s4.* FROM s4, (SELECT quantile_cont(Superplasticizer, 0.25) AS q1, quantile_cont(Superplasticizer, 0.75) AS q3 FROM s4) q
  WHERE Superplasticizer >= q1 - 3 * (q3 - q1) AND Superplasticizer <= q3 + 3 * (q3 - q1)
), s6 AS MATERIALIZED (
  SELECT s5.* FROM s5, (SELECT quantile_cont(CoarseAggregate, 0.25) AS q1, quantile_cont(CoarseAggregate, 0.75) AS q3 FROM s5) q
  WHERE CoarseAggregate >= q1 - 3 * (q3 - q1) AND CoarseAggregate <= q3 + 3 * (q3 - q1)
), s7 AS MATERIALIZED (
  SELECT s6.* FROM s6, (SELECT quantile_cont(FineAggregate, 0.25) AS q1, quantile_cont(FineAggregate, 0.75) AS q3 FROM s6) q
  WHERE FineAggregate >= q1 - 3 * (q3 - q1) AND FineAggregate <= q3 + 3 * (q3 - q1)
), s8 AS MATERIALIZED (
  SELECT s7.* FROM s7, (SELECT quantile_cont(Age, 0.25) AS q1, quantile_cont(Age, 0.75) AS q3 FROM s7) q
  WHERE Age >= q1 - 3 * (q3 - q1) AND Age <= q3 + 3 * (q3 - q1)
), s9 AS MATERIALIZED (
  SELECT s8.* FROM s8, (SELECT quantile_cont(Strength, 0.25) AS q1, quantile_cont(Strength, 0.75) AS q3 FROM s8) q
  WHERE Strength >= q1 - 3 * (q3 - q1) AND Strength <= q3 + 3 * (q3 - q1)
)
SELECT test_id, Source, Serial_No, Cement, Slag, FlyAsh, Water, Superplasticizer, CoarseAggregate, FineAggregate, Age, Strength, MK, TCM, Water_TCM_Ratio, VMA, RCA_20_Down, RCA_10_DOWN, CAST(recorded_at AS TIMESTAMP) AS recorded_at FROM s9
