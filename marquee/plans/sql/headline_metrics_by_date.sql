WITH @all_calendar@
SELECT snapshot_date,
    CAST(count(*) AS BIGINT) AS total_titles,
    CAST(count(*) FILTER (WHERE release_bucket = 'recent' AND days_from_snapshot BETWEEN -30 AND 0) AS BIGINT) AS last_30_days,
    CAST(count(*) FILTER (WHERE release_bucket = 'recent' AND days_from_snapshot BETWEEN -90 AND 0) AS BIGINT) AS last_90_days,
    CAST(count(*) FILTER (WHERE release_bucket = 'upcoming' AND days_from_snapshot BETWEEN 1 AND 30) AS BIGINT) AS next_30_days,
    CAST(count(*) FILTER (WHERE release_bucket = 'upcoming' AND days_from_snapshot BETWEEN 1 AND 90) AS BIGINT) AS next_90_days,
    CAST(count(*) FILTER (WHERE release_bucket = 'recent' AND days_from_snapshot BETWEEN -90 AND 0 AND rating > 0) AS BIGINT)
        AS rated_last_90_days
FROM calendar GROUP BY snapshot_date
