WITH @latest_calendar@
SELECT release_bucket,
    CAST(printf('%.2f', CAST(sum(CAST(rating AS DECIMAL(20, 6))) FILTER (WHERE rating > 0) AS DOUBLE)
        / count(*) FILTER (WHERE rating > 0)) AS DOUBLE) AS avg_rating
FROM calendar GROUP BY release_bucket
