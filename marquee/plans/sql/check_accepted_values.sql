SELECT 'game_snapshots' AS table_name, 'segment' AS column_name, segment AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM game_snapshots WHERE segment IS NOT NULL AND segment NOT IN ('recent', 'upcoming') GROUP BY segment
UNION ALL
SELECT 'load_runs', 'status', status, CAST(count(*) AS BIGINT)
FROM load_runs WHERE status IS NOT NULL AND status NOT IN ('running', 'succeeded', 'failed') GROUP BY status
