WITH @latest@,
tagged AS (
    SELECT game_id, released,
        CASE WHEN released BETWEEN snapshot_date - 365 AND snapshot_date THEN 'recent'
             WHEN released BETWEEN snapshot_date + 1 AND snapshot_date + 365 THEN 'upcoming' END AS segment,
        abs(datediff('day', snapshot_date, released)) AS distance
    FROM latest
),
ranked AS (
    SELECT segment, CAST(row_number() OVER (PARTITION BY segment ORDER BY distance, game_id) AS INTEGER) AS position,
        game_id, released
    FROM tagged WHERE segment IS NOT NULL
)
SELECT segment, position, CAST(ceil(position / 40.0) AS INTEGER) AS page_number, game_id, released
FROM ranked WHERE position <= 120
