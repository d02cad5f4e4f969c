SELECT run_id, CAST(count(*) AS BIGINT) AS snapshot_rows
FROM game_snapshots s WHERE run_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM load_runs r WHERE r.run_id = s.run_id)
GROUP BY run_id
