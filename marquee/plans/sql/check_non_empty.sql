WITH @pages@
SELECT snapshot_date, records, records = 0 AS is_empty FROM fetch_stats
