WITH @latest@
SELECT game_id, released, CAST(date_trunc('month', released) AS DATE) AS release_month FROM latest
