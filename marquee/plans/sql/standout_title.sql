WITH @latest_calendar@,
@windows@,
tagged AS (
    SELECT w.window_order, w."window", w.bucket, c.*
    FROM windows w JOIN calendar c
      ON c.release_bucket = w.bucket AND c.days_from_snapshot BETWEEN w.lo AND w.hi
),
standouts AS (
    SELECT * FROM tagged
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, window_order ORDER BY
        CASE WHEN bucket = 'upcoming' THEN added END DESC NULLS LAST,
        rating DESC NULLS LAST,
        CASE WHEN bucket = 'recent' THEN released END DESC NULLS LAST,
        CASE WHEN bucket = 'upcoming' THEN released END ASC NULLS LAST,
        game_name ASC NULLS LAST, game_id ASC NULLS LAST) = 1
)
SELECT w."window", s.game_id, s.game_name, s.rating, s.added
FROM windows w LEFT JOIN standouts s USING (window_order)
