SELECT * FROM game_snapshots WHERE snapshot_date = DATE '2026-10-12'
