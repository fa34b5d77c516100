-- The five columns of mix_tests with most missing values (NULL, or NaN in doubles).
WITH c AS (
  SELECT 'test_id' AS column_name, count(*) FILTER (WHERE test_id IS NULL) AS missing FROM mix_tests
  UNION ALL
  SELECT 'Source' AS column_name, count(*) FILTER (WHERE Source IS NULL) AS missing FROM mix_tests
  UNION ALL
  SELECT 'Serial_No' AS column_name, count(*) FILTER (WHERE Serial_No IS NULL) AS missing FROM mix_tests
  UNION ALL
  SELECT 'Cement' AS column_name, count(*) FILTER (WHERE Cement IS NULL OR isnan(Cement)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'Slag' AS column_name, count(*) FILTER (WHERE Slag IS NULL OR isnan(Slag)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'FlyAsh' AS column_name, count(*) FILTER (WHERE FlyAsh IS NULL OR isnan(FlyAsh)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'Water' AS column_name, count(*) FILTER (WHERE Water IS NULL OR isnan(Water)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'Superplasticizer' AS column_name, count(*) FILTER (WHERE Superplasticizer IS NULL OR isnan(Superplasticizer)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'CoarseAggregate' AS column_name, count(*) FILTER (WHERE CoarseAggregate IS NULL OR isnan(CoarseAggregate)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'FineAggregate' AS column_name, count(*) FILTER (WHERE FineAggregate IS NULL OR isnan(FineAggregate)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'Age' AS column_name, count(*) FILTER (WHERE Age IS NULL OR isnan(Age)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'Strength' AS column_name, count(*) FILTER (WHERE Strength IS NULL OR isnan(Strength)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'MK' AS column_name, count(*) FILTER (WHERE MK IS NULL OR isnan(MK)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'TCM' AS column_name, count(*) FILTER (WHERE TCM IS NULL OR isnan(TCM)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'Water_TCM_Ratio' AS column_name, count(*) FILTER (WHERE Water_TCM_Ratio IS NULL OR isnan(Water_TCM_Ratio)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'VMA' AS column_name, count(*) FILTER (WHERE VMA IS NULL OR isnan(VMA)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'RCA_20_Down' AS column_name, count(*) FILTER (WHERE RCA_20_Down IS NULL OR isnan(RCA_20_Down)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'RCA_10_DOWN' AS column_name, count(*) FILTER (WHERE RCA_10_DOWN IS NULL OR isnan(RCA_10_DOWN)) AS missing FROM mix_tests
  UNION ALL
  SELECT 'recorded_at' AS column_name, count(*) FILTER (WHERE recorded_at IS NULL) AS missing FROM mix_tests
)
SELECT CAST(row_number() OVER (ORDER BY missing DESC, column_name) AS INTEGER) AS rank, column_name, CAST(missing AS BIGINT) AS missing
FROM c WHERE missing > 0 ORDER BY missing DESC, column_name LIMIT 5
