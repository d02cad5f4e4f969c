WITH @latest_calendar@,
pieces AS (
    SELECT game_id, generate_subscripts(string_split(genre_names, ','), 1) AS i, string_split(genre_names, ',') AS parts
    FROM calendar WHERE genre_names IS NOT NULL
),
stripped AS (
    SELECT game_id, i, regexp_replace(parts[i], '^[\s\p{Z}\x1c-\x1f]+|[\s\p{Z}\x1c-\x1f]+$', '', 'g') AS label
    FROM pieces
)
SELECT game_id, CAST(row_number() OVER (PARTITION BY game_id ORDER BY i) AS INTEGER) AS position, label
FROM stripped WHERE label <> ''
