WITH @latest@
SELECT game_id, coalesce(tba, false) AS is_tba, coalesce(platforms_json, '[]') AS platforms_json,
    coalesce(genres_json, '[]') AS genres_json, coalesce(stores_json, '[]') AS stores_json,
    nullif(json_extract_string(esrb_rating_json, '$.name'), '') AS esrb_rating_name
FROM latest
