WITH @latest@
SELECT game_id,
    CASE WHEN rating IS NULL THEN 'n/a' WHEN rating = floor(rating) THEN format('{:,}', CAST(rating AS BIGINT)) ELSE rtrim(rtrim(printf('%.2f', rating), '0'), '.') END AS rating_text,
    CASE WHEN added IS NULL THEN 'n/a' ELSE format('{:,}', added) END AS added_text,
    CASE WHEN released IS NULL THEN 'n/a' ELSE strftime(released, '%Y-%m-%d') END AS released_text,
    CASE WHEN updated_at IS NULL THEN 'n/a'
         WHEN CAST(CAST(updated_at AS TIMESTAMP) AS TIME) = TIME '00:00:00' THEN strftime(CAST(updated_at AS TIMESTAMP), '%Y-%m-%d')
         ELSE strftime(CAST(updated_at AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') END AS updated_text,
    CASE WHEN coalesce(tba, false) THEN 'True' ELSE 'False' END AS tba_text
FROM latest
