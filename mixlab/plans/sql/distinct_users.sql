-- Exact number of distinct users in the usage log.
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM usage_logs
