-- The three strongest quakes of each region.
SELECT coalesce(flynn_region, 'N/A') AS region,
       CAST(row_number() OVER ranking AS INTEGER) AS place,
       unid, mag, "time", depth
FROM earthquakes
WHERE mag BETWEEN -2 AND 10 AND mag <> 0
WINDOW ranking AS (
    PARTITION BY coalesce(flynn_region, 'N/A') ORDER BY mag DESC, "time" NULLS LAST, unid
)
QUALIFY place <= 3
