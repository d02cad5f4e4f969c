WITH @latest_calendar@
SELECT * FROM calendar WHERE release_bucket = 'upcoming' AND days_from_snapshot BETWEEN 1 AND 90
