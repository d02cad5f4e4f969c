WITH @latest_calendar@
SELECT CAST(count(*) FILTER (WHERE game_id IS NULL OR game_name IS NULL OR release_bucket IS NULL) AS BIGINT) AS null_key_rows
FROM calendar
