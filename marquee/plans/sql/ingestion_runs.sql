SELECT run_id, snapshot_date, status, started_at, completed_at, window_start_date, window_end_date,
    pages_fetched, segments_fetched, rows_loaded, error_message
FROM load_runs QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY log_id DESC) = 1
