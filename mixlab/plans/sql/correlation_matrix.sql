-- Pearson r of every ordered pair of profile columns over rows where both exist.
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
), p AS (
  SELECT row_number() OVER () AS rid, Cement, Slag, FlyAsh, Water, Superplasticizer, CoarseAggregate, FineAggregate, Age, Strength,
    CASE WHEN Cement = 0 OR isinf(Water / Cement) THEN NULL ELSE Water / Cement END AS Water_Cement_Ratio,
    Cement + Slag + FlyAsh AS Binder,
    CASE WHEN CoarseAggregate = 0 OR isinf(FineAggregate / CoarseAggregate) THEN NULL ELSE FineAggregate / CoarseAggregate END AS Fine_to_Coarse_Ratio
  FROM m
), l AS (
  UNPIVOT p ON Cement, Slag, FlyAsh, Water, Superplasticizer, CoarseAggregate, FineAggregate, Age, Strength,
    Water_Cement_Ratio, Binder, Fine_to_Coarse_Ratio INTO NAME column_name VALUE v
)
SELECT a.column_name AS col_a, b.column_name AS col_b,
  CASE WHEN count(*) >= 2 AND var_pop(a.v) > 0 AND var_pop(b.v) > 0 THEN corr(a.v, b.v) END AS r,
  CAST(count(*) AS BIGINT) AS n_pairs
FROM l a JOIN l b ON a.rid = b.rid
GROUP BY a.column_name, b.column_name
