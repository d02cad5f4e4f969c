SELECT snapshot_date, CAST(snapshot_date - 365 AS DATE) AS recent_start, snapshot_date AS recent_end,
    CAST(snapshot_date + 1 AS DATE) AS upcoming_start, CAST(snapshot_date + 365 AS DATE) AS upcoming_end,
    CAST(snapshot_date - 365 AS DATE) AS window_start_date, CAST(snapshot_date + 365 AS DATE) AS window_end_date
FROM (SELECT DISTINCT snapshot_date FROM catalog_pages)
