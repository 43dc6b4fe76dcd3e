-- A connector starts at a seq. A topic carries neither NaN nor the infinities.
WITH connectors AS (
    SELECT 'first' AS connector, -(1::HUGEINT << 64) AS start
    UNION ALL
    SELECT 'second', coalesce(min(seq), 1::HUGEINT << 64)
    FROM feed_frames WHERE received_at >= '2024-09-01'
), records AS (
    SELECT connector, unid, CASE
        WHEN seq >= start THEN op
        WHEN NOT is_delete AND (is_last OR next_seq >= start) THEN 'r'
    END AS published
    FROM connectors, feed_writes
), counts AS (
    SELECT connector, unid,
           count(*) FILTER (published = 'r') AS snapshots, count(*) FILTER (published = 'c') AS creates,
           count(*) FILTER (published = 'u') AS updates, count(*) FILTER (published = 'd') AS deletes
    FROM records WHERE published IS NOT NULL
    GROUP BY ALL
)
SELECT counts.*, deletes AS tombstones, live.unid IS NOT NULL AS is_live, source_id, source_catalog,
       lastupdate, "time", flynn_region, CASE WHEN isfinite(lat) THEN lat END AS lat,
       CASE WHEN isfinite(lon) THEN lon END AS lon, CASE WHEN isfinite(depth) THEN depth END AS depth,
       evtype, auth, CASE WHEN isfinite(mag) THEN mag END AS mag, magtype, action, received_at
FROM counts LEFT JOIN (FROM feed_writes WHERE is_last AND NOT is_delete) live ON live.unid = counts.unid
