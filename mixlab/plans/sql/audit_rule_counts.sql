-- How often each plausibility rule fires, with flagged and total rows.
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
  SELECT test_id, Source,
    CASE WHEN Cement = 0 OR isinf(Water / Cement) THEN NULL ELSE Water / Cement END AS wcr,
    coalesce(Cement, 0) + coalesce(Slag, 0) + coalesce(FlyAsh, 0) AS binder,
    CASE WHEN CoarseAggregate = 0 OR isinf(FineAggregate / CoarseAggregate) THEN NULL ELSE FineAggregate / CoarseAggregate END AS fcr,
    coalesce(Cement, 0) + coalesce(Slag, 0) + coalesce(FlyAsh, 0) + coalesce(Water, 0) + coalesce(Superplasticizer, 0)
      + coalesce(CoarseAggregate, 0) + coalesce(FineAggregate, 0) AS tmm,
    coalesce(Cement, 0) AS c, coalesce(Water, 0) AS w, coalesce(Age, 0) AS a, coalesce(Superplasticizer, 0) AS sp
  FROM m
), z AS (
  SELECT test_id, Source, wcr, binder, fcr, tmm, c, w, a, sp,
    coalesce(wcr, 0) AS wz, coalesce(binder, 0) AS bz, coalesce(fcr, 0) AS fz, coalesce(tmm, 0) AS tz
  FROM f
), w AS (
  SELECT *, list_filter([
    CASE WHEN c <= 0 THEN 'no_cement' END,
    CASE WHEN w <= 0 THEN 'no_water' END,
    CASE WHEN bz <= 0 THEN 'no_binder' END,
    CASE WHEN wz < 0.2 THEN 'wc_low' END,
    CASE WHEN wz > 0.8 THEN 'wc_high' END,
    CASE WHEN a < 1 THEN 'age_low' END,
    CASE WHEN a > 365 THEN 'age_high' END,
    CASE WHEN tz < 1000 OR tz > 4000 THEN 'mass_range:' || printf('%.0f', tz) END,
    CASE WHEN fz < 0.3 OR fz > 1.5 THEN 'fine_coarse_range:' || printf('%.2f', fz) END,
    CASE WHEN sp < 0 OR sp > 50 THEN 'plasticizer_range:' || printf('%.1f', sp) END
  ], lambda x: x IS NOT NULL) AS warnings
  FROM z
), r AS (
  SELECT * FROM (VALUES (1, 'no_cement'), (2, 'no_water'), (3, 'no_binder'), (4, 'wc_low'), (5, 'wc_high'),
    (6, 'age_low'), (7, 'age_high'), (8, 'mass_range'), (9, 'fine_coarse_range'), (10, 'plasticizer_range')) t(rule_no, code)
), fired AS (
  SELECT split_part(x, ':', 1) AS code, count(*) AS n FROM (SELECT unnest(warnings) AS x FROM w) GROUP BY 1
)
SELECT CAST(r.rule_no AS INTEGER) AS rule_no, r.code, CAST(coalesce(fired.n, 0) AS BIGINT) AS fired,
  (SELECT CAST(count(*) AS BIGINT) FROM w WHERE len(warnings) > 0) AS flagged_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM w) AS total_rows
FROM r LEFT JOIN fired USING (code)
