WITH @latest_calendar@,
pieces AS (
    SELECT regexp_replace(unnest(string_split(genre_names, ',')), '^[\s\p{Z}\x1c-\x1f]+|[\s\p{Z}\x1c-\x1f]+$', '', 'g') AS genre
    FROM calendar WHERE release_bucket = 'upcoming' AND days_from_snapshot BETWEEN 1 AND 90 AND genre_names IS NOT NULL
)
SELECT genre, CAST(count(*) AS BIGINT) AS titles FROM pieces WHERE genre <> ''
GROUP BY genre ORDER BY titles DESC, genre ASC LIMIT 5
