WITH @latest@
SELECT game_id, slug, CASE WHEN slug IS NOT NULL THEN '@url_prefix@' || slug END AS source_url FROM latest
