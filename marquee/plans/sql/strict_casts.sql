SELECT snapshot_date, game_id, CAST(updated_at AS TIMESTAMP) AS updated_at,
    CAST(rating AS DOUBLE) AS rating, CAST(ratings_count AS INTEGER) AS ratings_count,
    CAST(metacritic AS INTEGER) AS metacritic, CAST(added AS INTEGER) AS added
FROM game_snapshots
