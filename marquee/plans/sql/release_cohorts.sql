WITH @latest_calendar@
SELECT c.snapshot_date, c.window_start_date, c.window_end_date, c.game_id, c.slug, c.game_name, c.source_url,
    c.released, c.release_month, coalesce(l.tba, false) AS is_tba, c.release_bucket, c.days_from_snapshot,
    c.rating, c.ratings_count, c.metacritic, c.added, c.esrb_rating_name, c.background_image_url
FROM calendar c JOIN latest l USING (snapshot_date, game_id)
