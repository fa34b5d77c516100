-- The first ten lab tests by test_id.
SELECT test_id, Source, Cement, Water, Age, Strength FROM mix_tests ORDER BY test_id LIMIT 10
