-- Counts and magnitudes by region and month, by region, and in total.
SELECT CASE grouping(region, quake_month)
           WHEN 0 THEN 'region_month' WHEN 1 THEN 'region' ELSE 'total'
       END AS level,
       region,
       quake_month,
       count(*) AS quakes,
       count(mag) AS rated_quakes,
       avg(mag) AS mean_mag,
       max(mag) AS max_mag
FROM (
    SELECT coalesce(flynn_region, 'N/A') AS region,
           CAST(date_trunc('month', "time") AS DATE) AS quake_month,
           CASE WHEN mag BETWEEN -2 AND 10 AND mag <> 0 THEN mag END AS mag
    FROM earthquakes
)
GROUP BY ROLLUP (region, quake_month)
