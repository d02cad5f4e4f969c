WITH @latest_calendar@
SELECT coalesce(primary_platform, 'Unknown') AS platform, CAST(count(*) AS BIGINT) AS titles
FROM calendar WHERE release_bucket = 'upcoming' AND days_from_snapshot BETWEEN 1 AND 90
GROUP BY 1 ORDER BY titles DESC, platform ASC LIMIT 5
