-- Values strictly outside the clipping fence, per base column with a positive count.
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
), f AS (
  SELECT 'Cement' AS column_name, greatest(0, q1 - 3 * (q3 - q1)) AS lo, q3 + 3 * (q3 - q1) AS hi,
    (SELECT count(*) FROM m WHERE Cement < greatest(0, q1 - 3 * (q3 - q1)) OR Cement > q3 + 3 * (q3 - q1)) AS outliers
  FROM (SELECT quantile_cont(Cement, 0.25) AS q1, quantile_cont(Cement, 0.75) AS q3 FROM m)
  UNION ALL
  SELECT 'Slag' AS column_name, greatest(0, q1 - 3 * (q3 - q1)) AS lo, q3 + 3 * (q3 - q1) AS hi,
    (SELECT count(*) FROM m WHERE Slag < greatest(0, q1 - 3 * (q3 - q1)) OR Slag > q3 + 3 * (q3 - q1)) AS outliers
  FROM (SELECT quantile_cont(Slag, 0.25) AS q1, quantile_cont(Slag, 0.75) AS q3 FROM m)
  UNION ALL
  SELECT 'FlyAsh' AS column_name, greatest(0, q1 - 3 * (q3 - q1)) AS lo, q3 + 3 * (q3 - q1) AS hi,
    (SELECT count(*) FROM m WHERE FlyAsh < greatest(0, q1 - 3 * (q3 - q1)) OR FlyAsh > q3 + 3 * (q3 - q1)) AS outliers
  FROM (SELECT quantile_cont(FlyAsh, 0.25) AS q1, quantile_cont(FlyAsh, 0.75) AS q3 FROM m)
  UNION ALL
  SELECT 'Water' AS column_name, greatest(0, q1 - 3 * (q3 - q1)) AS lo, q3 + 3 * (q3 - q1) AS hi,
    (SELECT count(*) FROM m WHERE Water < greatest(0, q1 - 3 * (q3 - q1)) OR Water > q3 + 3 * (q3 - q1)) AS outliers
  FROM (SELECT quantile_cont(Water, 0.25) AS q1, quantile_cont(Water, 0.75) AS q3 FROM m)
  UNION ALL
  SELECT 'Superplasticizer' AS column_name, greatest(0, q1 - 3 * (q3 - q1)) AS lo, q3 + 3 * (q3 - q1) AS hi,
    (SELECT count(*) FROM m WHERE Superplasticizer < greatest(0, q1 - 3 * (q3 - q1)) OR Superplasticizer > q3 + 3 * (q3 - q1)) AS outliers
  FROM (SELECT quantile_cont(Superplasticizer, 0.25) AS q1, quantile_cont(Superplasticizer, 0.75) AS q3 FROM m)
  UNION ALL
  SELECT 'CoarseAggregate' AS column_name, greatest(0, q1 - 3 * (q3 - q1)) AS lo, q3 + 3 * (q3 - q1) AS hi,
    (SELECT count(*) FROM m WHERE CoarseAggregate < greatest(0, q1 - 3 * (q3 - q1)) OR CoarseAggregate > q3 + 3 * (q3 - q1)) AS outliers
  FROM (SELECT quantile_cont(CoarseAggregate, 0.25) AS q1, quantile_cont(CoarseAggregate, 0.75) AS q3 FROM m)
  UNION ALL
  SELECT 'FineAggregate' AS column_name, greatest(0, q1 - 3 * (q3 - q1)) AS lo, q3 + 3 * (q3 - q1) AS hi,
    (SELECT count(*) FROM m WHERE FineAggregate < greatest(0, q1 - 3 * (q3 - q1)) OR FineAggregate > q3 + 3 * (q3 - q1)) AS outliers
  FROM (SELECT quantile_cont(FineAggregate, 0.25) AS q1, quantile_cont(FineAggregate, 0.75) AS q3 FROM m)
  UNION ALL
  SELECT 'Age' AS column_name, greatest(0, q1 - 3 * (q3 - q1)) AS lo, q3 + 3 * (q3 - q1) AS hi,
    (SELECT count(*) FROM m WHERE Age < greatest(0, q1 - 3 * (q3 - q1)) OR Age > q3 + 3 * (q3 - q1)) AS outliers
  FROM (SELECT quantile_cont(Age, 0.25) AS q1, quantile_cont(Age, 0.75) AS q3 FROM m)
)
SELECT column_name, lo, hi, CAST(outliers AS BIGINT) AS outliers FROM f WHERE outliers > 0
