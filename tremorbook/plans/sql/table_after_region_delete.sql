-- The table without the rows whose region is the placeholder. Null regions stay.
SELECT * FROM earthquakes WHERE flynn_region IS DISTINCT FROM 'N/A'
