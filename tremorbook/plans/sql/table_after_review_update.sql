-- The table after the rows without a region have been put under review.
SELECT * REPLACE (
           CASE WHEN flynn_region = 'N/A' THEN 'UNDER REVIEW' ELSE flynn_region END AS flynn_region,
           CASE WHEN flynn_region = 'N/A' THEN 6.1 ELSE mag END AS mag
       ),
       flynn_region IS NOT DISTINCT FROM 'N/A' AS was_updated
FROM earthquakes
