WITH @latest_calendar@
SELECT release_bucket, CAST(count(*) FILTER (WHERE rating > 0) AS BIGINT) AS rated_titles
FROM calendar GROUP BY release_bucket
