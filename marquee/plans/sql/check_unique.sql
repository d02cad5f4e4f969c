SELECT snapshot_date, game_id, CAST(count(*) AS BIGINT) AS occurrences
FROM game_snapshots WHERE snapshot_date IS NOT NULL AND game_id IS NOT NULL
GROUP BY snapshot_date, game_id HAVING count(*) > 1
