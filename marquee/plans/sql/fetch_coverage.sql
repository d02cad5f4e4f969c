WITH @pages@,
seqs AS (
    SELECT snapshot_date, shard_id, segment, CAST(count(DISTINCT page_number) AS BIGINT) AS pages_landed
    FROM catalog_pages
    GROUP BY snapshot_date, shard_id, segment
),
reached_facts AS (
    SELECT r.snapshot_date, r.shard_id, r.segment, r.page_number, r.is_corrupt, r.result_count, f.has_next,
        CASE WHEN NOT f.is_corrupt THEN TRY_CAST(json_extract(f.body, '$.count') AS BIGINT) END AS reported
    FROM reached r JOIN facts f USING (page_id)
),
per_seq AS (
    SELECT snapshot_date, shard_id, segment,
        CAST(count(*) AS BIGINT) AS pages_reached,
        CAST(coalesce(sum(result_count), 0) AS BIGINT) AS records,
        max(CASE WHEN page_number = 1 AND NOT is_corrupt THEN reported END) AS reported_count,
        bool_or(page_number = 3 AND coalesce(has_next, false)) AS more_pages
    FROM reached_facts
    GROUP BY snapshot_date, shard_id, segment
)
SELECT s.snapshot_date, s.shard_id, s.segment, s.pages_landed,
    CAST(coalesce(p.pages_reached, 0) AS BIGINT) AS pages_reached,
    CAST(coalesce(p.records, 0) AS BIGINT) AS records,
    CAST(p.reported_count AS BIGINT) AS reported_count,
    coalesce(p.more_pages, false) AS more_pages,
    coalesce(p.reported_count > coalesce(p.records, 0), false) AS short_fetch
FROM seqs s LEFT JOIN per_seq p USING (snapshot_date, shard_id, segment)
