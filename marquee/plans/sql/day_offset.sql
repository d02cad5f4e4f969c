WITH @latest@
SELECT game_id, CAST(datediff('day', snapshot_date, released) AS BIGINT) AS days_from_snapshot,
    CAST(abs(datediff('day', snapshot_date, released)) AS BIGINT) AS days_abs
FROM latest
