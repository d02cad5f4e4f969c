WITH @latest_calendar@
SELECT snapshot_date, game_id, genre_names FROM calendar WHERE genre_names IS NOT NULL
