WITH @latest_calendar@
SELECT snapshot_date, window_start_date, window_end_date, game_id, game_name, release_bucket, released,
    days_from_snapshot, primary_platform, platform_names, genre_names, rating, ratings_count, metacritic, added,
    source_url,
    CAST(row_number() OVER (ORDER BY CASE release_bucket WHEN 'upcoming' THEN 0 WHEN 'recent' THEN 1 ELSE 2 END,
        released ASC NULLS LAST, rating DESC NULLS LAST, game_name ASC NULLS LAST, game_id ASC NULLS LAST) AS BIGINT)
        AS export_position
FROM calendar
