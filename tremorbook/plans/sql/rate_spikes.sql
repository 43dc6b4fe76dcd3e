-- Days with at least three quakes, and over three times the region's mean of the 30 days before.
WITH days AS (
    SELECT coalesce(flynn_region, 'N/A') AS region, CAST("time" AS DATE) AS quake_date,
           count(*) AS quakes
    FROM earthquakes
    WHERE "time" IS NOT NULL
    GROUP BY ALL
)
SELECT d.region, d.quake_date, d.quakes, CAST(coalesce(sum(p.quakes), 0) AS BIGINT) AS prior_quakes
FROM days AS d
LEFT JOIN days AS p ON p.region = d.region AND d.quake_date - p.quake_date BETWEEN 1 AND 30
GROUP BY d.region, d.quake_date, d.quakes
HAVING d.quakes >= 3 AND 10 * d.quakes > prior_quakes
