SELECT page_id, snapshot_date, shard_id, segment, page_number, is_corrupt, result_count, has_next,
    CASE WHEN NOT is_corrupt THEN TRY_CAST(json_extract(body, '$.count') AS BIGINT) END AS count
FROM (WITH @pages@ SELECT * FROM facts)
