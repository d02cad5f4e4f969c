WITH per_date AS (
    SELECT game_id, snapshot_date, first(name) AS game_name, first(added) AS added, first(rating) AS rating,
        first(ratings_count) AS ratings_count, first(metacritic) AS metacritic, first(released) AS released
    FROM game_snapshots
    GROUP BY game_id, snapshot_date
),
paired AS (
    SELECT *,
        lag(snapshot_date) OVER w AS previous_snapshot_date,
        lag(added) OVER w AS p_added,
        lag(rating) OVER w AS p_rating,
        lag(ratings_count) OVER w AS p_ratings_count,
        lag(metacritic) OVER w AS p_metacritic,
        lag(released) OVER w AS p_released
    FROM per_date
    WINDOW w AS (PARTITION BY game_id ORDER BY snapshot_date)
),
flagged AS (
    SELECT *,
        added IS DISTINCT FROM p_added AS d_added,
        rating IS DISTINCT FROM p_rating AS d_rating,
        ratings_count IS DISTINCT FROM p_ratings_count AS d_ratings_count,
        metacritic IS DISTINCT FROM p_metacritic AS d_metacritic,
        released IS DISTINCT FROM p_released AS d_released
    FROM paired
    WHERE previous_snapshot_date IS NOT NULL
)
SELECT game_id, snapshot_date, previous_snapshot_date, game_name,
    CAST(added - p_added AS BIGINT) AS added_change,
    rating - p_rating AS rating_change,
    CAST(ratings_count - p_ratings_count AS BIGINT) AS ratings_count_change,
    CAST(metacritic - p_metacritic AS BIGINT) AS metacritic_change,
    CAST(datediff('day', p_released, released) AS BIGINT) AS release_moved_days,
    concat_ws(',',
        CASE WHEN d_added THEN 'added' END,
        CASE WHEN d_rating THEN 'rating' END,
        CASE WHEN d_ratings_count THEN 'ratings_count' END,
        CASE WHEN d_metacritic THEN 'metacritic' END,
        CASE WHEN d_released THEN 'released' END) AS changed_fields
FROM flagged
WHERE d_added OR d_rating OR d_ratings_count OR d_metacritic OR d_released
