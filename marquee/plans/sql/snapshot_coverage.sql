WITH @latest@
SELECT min(window_start_date) AS recent_start, snapshot_date, CAST(snapshot_date + 1 AS DATE) AS upcoming_start,
    max(window_end_date) AS upcoming_end
FROM latest GROUP BY snapshot_date
