WITH @latest@
SELECT game_id, name AS title, released AS release_date, CAST(NULL AS BIGINT) AS days_until_release FROM latest
