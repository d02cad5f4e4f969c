WITH per_date AS (
    SELECT game_id, snapshot_date, first(name) AS game_name, first(released) AS released, first(added) AS added
    FROM game_snapshots
    GROUP BY game_id, snapshot_date
),
paired AS (
    SELECT *,
        lag(snapshot_date) OVER (PARTITION BY game_id ORDER BY snapshot_date) AS previous_snapshot_date,
        lag(added) OVER (PARTITION BY game_id ORDER BY snapshot_date) AS previous_added
    FROM per_date
),
candidates AS (
    SELECT *, CAST(datediff('day', snapshot_date, released) AS BIGINT) AS days_from_snapshot,
        CAST(added - previous_added AS BIGINT) AS added_gain
    FROM paired
    WHERE previous_added IS NOT NULL AND added IS NOT NULL
        AND datediff('day', snapshot_date, released) BETWEEN 1 AND 90
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY added_gain DESC, added DESC,
        game_name ASC NULLS LAST, game_id ASC) AS BIGINT) AS rank_in_group
    FROM candidates
)
SELECT snapshot_date, rank_in_group, game_id, game_name, released, days_from_snapshot,
    previous_snapshot_date, previous_added, added, added_gain
FROM ranked
WHERE rank_in_group <= 10
