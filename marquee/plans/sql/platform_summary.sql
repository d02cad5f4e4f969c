WITH @latest_calendar@
SELECT snapshot_date, game_id, primary_platform, platform_names FROM calendar WHERE platform_names IS NOT NULL
