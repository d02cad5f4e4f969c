WITH @latest@,
elements AS (SELECT snapshot_date, game_id, unnest(json_extract(platforms_json, '$[*]')) AS e FROM latest),
bridge AS (
    SELECT snapshot_date, game_id, nullif(json_extract_string(e, '$.platform.name'), '') AS platform_name
    FROM elements WHERE nullif(json_extract_string(e, '$.platform.name'), '') IS NOT NULL
)
SELECT snapshot_date, game_id, platform_name,
    CAST(row_number() OVER (PARTITION BY snapshot_date, game_id ORDER BY platform_name) AS BIGINT) AS platform_rank
FROM bridge
