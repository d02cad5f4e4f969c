WITH @latest@
SELECT game_id,
    TRY_CAST(json_extract_string(esrb_rating_json, '$.id') AS BIGINT) AS esrb_rating_id,
    json_extract_string(esrb_rating_json, '$.name') AS esrb_rating_name,
    json_extract_string(esrb_rating_json, '$.slug') AS esrb_rating_slug
FROM latest
