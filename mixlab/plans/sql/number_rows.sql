-- Dense 1-based position of every lab test row by test_id.
SELECT CAST(row_number() OVER (ORDER BY test_id) AS BIGINT) AS row_no, test_id FROM mix_tests
