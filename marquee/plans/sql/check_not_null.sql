SELECT column_name, CAST(failures AS BIGINT) AS failures FROM (
    SELECT 'snapshot_date' AS column_name, count(*) FILTER (WHERE snapshot_date IS NULL) AS failures FROM game_snapshots
    UNION ALL SELECT 'window_start_date', count(*) FILTER (WHERE window_start_date IS NULL) FROM game_snapshots
    UNION ALL SELECT 'window_end_date', count(*) FILTER (WHERE window_end_date IS NULL) FROM game_snapshots
    UNION ALL SELECT 'run_id', count(*) FILTER (WHERE run_id IS NULL) FROM game_snapshots
    UNION ALL SELECT 'segment', count(*) FILTER (WHERE segment IS NULL) FROM game_snapshots
    UNION ALL SELECT 'page_number', count(*) FILTER (WHERE page_number IS NULL) FROM game_snapshots
    UNION ALL SELECT 'game_id', count(*) FILTER (WHERE game_id IS NULL) FROM game_snapshots
    UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL) FROM game_snapshots
)
