WITH per_date AS (
    SELECT game_id, snapshot_date, first(released) AS released, first(name) AS game_name
    FROM game_snapshots
    GROUP BY game_id, snapshot_date
),
paired AS (
    SELECT game_id, snapshot_date,
        lag(snapshot_date) OVER (PARTITION BY game_id ORDER BY snapshot_date) AS previous_snapshot_date,
        game_name,
        lag(released) OVER (PARTITION BY game_id ORDER BY snapshot_date) AS previous_released,
        released
    FROM per_date
)
SELECT game_id, snapshot_date, previous_snapshot_date, game_name, previous_released, released,
    CAST(datediff('day', previous_released, released) AS BIGINT) AS days_moved,
    CASE WHEN released IS NULL THEN 'undated'
         WHEN previous_released IS NULL THEN 'dated'
         WHEN released > previous_released THEN 'later'
         ELSE 'earlier' END AS change
FROM paired
WHERE previous_snapshot_date IS NOT NULL AND released IS DISTINCT FROM previous_released
