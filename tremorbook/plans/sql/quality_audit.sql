-- One row per earthquake and problem.
SELECT unid, 'default_key' AS problem, auth FROM earthquakes WHERE unid = 'N/A'
UNION ALL SELECT unid, 'no_time', auth FROM earthquakes WHERE "time" IS NULL
UNION ALL SELECT unid, 'future_time', auth FROM earthquakes WHERE "time" > received_at
UNION ALL SELECT unid, 'no_position', auth FROM earthquakes
          WHERE lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0)
UNION ALL SELECT unid, 'bad_position', auth FROM earthquakes WHERE abs(lat) > 90 OR abs(lon) > 180
UNION ALL SELECT unid, 'no_mag', auth FROM earthquakes WHERE coalesce(mag, 0) = 0
UNION ALL SELECT unid, 'bad_mag', auth FROM earthquakes WHERE mag < -2 OR mag > 10
UNION ALL SELECT unid, 'no_region', auth FROM earthquakes
          WHERE coalesce(flynn_region, '') IN ('', 'N/A')
