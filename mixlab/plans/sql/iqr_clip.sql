-- Base columns clipped to [max(0, Q1 - 3 IQR), Q3 + 3 IQR]; Strength untouched.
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
), q AS (SELECT  quantile_cont(Cement, 0.25) AS Cement_1, quantile_cont(Cement, 0.75) AS Cement_3, quantile_cont(Slag, 0.25) AS Slag_1, quantile_cont(Slag, 0.75) AS Slag_3, quantile_cont(FlyAsh, 0.25) AS FlyAsh_1, quantile_cont(FlyAsh, 0.75) AS FlyAsh_3, quantile_cont(Water, 0.25) AS Water_1, quantile_cont(Water, 0.75) AS Water_3, quantile_cont(Superplasticizer, 0.25) AS Superplasticizer_1, quantile_cont(Superplasticizer, 0.75) AS Superplasticizer_3, quantile_cont(CoarseAggregate, 0.25) AS CoarseAggregate_1, quantile_cont(CoarseAggregate, 0.75) AS CoarseAggregate_3, quantile_cont(FineAggregate, 0.25) AS FineAggregate_1, quantile_cont(FineAggregate, 0.75) AS FineAggregate_3, quantile_cont(Age, 0.25) AS Age_1, quantile_cont(Age, 0.75) AS Age_3 FROM m)
SELECT m.test_id, CASE WHEN m.Cement < greatest(0, Cement_1 - 3 * (Cement_3 - Cement_1)) THEN greatest(0, Cement_1 - 3 * (Cement_3 - Cement_1)) WHEN m.Cement > (Cement_3 + 3 * (Cement_3 - Cement_1)) THEN (Cement_3 + 3 * (Cement_3 - Cement_1)) ELSE m.Cement END AS Cement, CASE WHEN m.Slag < greatest(0, Slag_1 - 3 * (Slag_3 - Slag_1)) THEN greatest(0, Slag_1 - 3 * (Slag_3 - Slag_1)) WHEN m.Slag > (Slag_3 + 3 * (Slag_3 - Slag_1)) THEN (Slag_3 + 3 * (Slag_3 - Slag_1)) ELSE m.Slag END AS Slag, CASE WHEN m.FlyAsh < greatest(0, FlyAsh_1 - 3 * (FlyAsh_3 - FlyAsh_1)) THEN greatest(0, FlyAsh_1 - 3 * (FlyAsh_3 - FlyAsh_1)) WHEN m.FlyAsh > (FlyAsh_3 + 3 * (FlyAsh_3 - FlyAsh_1)) THEN (FlyAsh_3 + 3 * (FlyAsh_3 - FlyAsh_1)) ELSE m.FlyAsh END AS FlyAsh, CASE WHEN m.Water < greatest(0, Water_1 - 3 * (Water_3 - Water_1)) THEN greatest(0, Water_1 - 3 * (Water_3 - Water_1)) WHEN m.Water > (Water_3 + 3 * (Water_3 - Water_1)) THEN (Water_3 + 3 * (Water_3 - Water_1)) ELSE m.Water END AS Water, CASE WHEN m.Superplasticizer < greatest(0, Superplasticizer_1 - 3 * (Superplasticizer_3 - Superplasticizer_1)) THEN greatest(0, Superplasticizer_1 - 3 * (Superplasticizer_3 - Superplasticizer_1)) WHEN m.Superplasticizer > (Superplasticizer_3 + 3 * (Superplasticizer_3 - Superplasticizer_1)) THEN (Superplasticizer_3 + 3 * (Superplasticizer_3 - Superplasticizer_1)) ELSE m.Superplasticizer END AS Superplasticizer, CASE WHEN m.CoarseAggregate < greatest(0, CoarseAggregate_1 - 3 * (CoarseAggregate_3 - CoarseAggregate_1)) THEN greatest(0, CoarseAggregate_1 - 3 * (CoarseAggregate_3 - CoarseAggregate_1)) WHEN m.CoarseAggregate > (CoarseAggregate_3 + 3 * (CoarseAggregate_3 - CoarseAggregate_1)) THEN (CoarseAggregate_3 + 3 * (CoarseAggregate_3 - CoarseAggregate_1)) ELSE m.CoarseAggregate END AS CoarseAggregate, CASE WHEN m.FineAggregate < greatest(0, FineAggregate_1 - 3 * (FineAggregate_3 - FineAggregate_1)) THEN greatest(0, FineAggregate_1 - 3 * (FineAggregate_3 - FineAggregate_1)) WHEN m.FineAggregate > (FineAggregate_3 + 3 * (FineAggregate_3 - FineAggregate_1)) THEN (FineAggregate_3 + 3 * (FineAggregate_3 - FineAggregate_1)) ELSE m.FineAggregate END AS FineAggregate, CASE WHEN m.Age < greatest(0, Age_1 - 3 * (Age_3 - Age_1)) THEN greatest(0, Age_1 - 3 * (Age_3 - Age_1)) WHEN m.Age > (Age_3 + 3 * (Age_3 - Age_1)) THEN (Age_3 + 3 * (Age_3 - Age_1)) ELSE m.Age END AS Age, m.Strength
FROM m, q
