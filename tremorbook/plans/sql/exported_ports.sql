-- What the monthly CSV files read back as: every value unchanged, but empty text as null.
SELECT 'ports_' || CAST(snapshot_month AS VARCHAR) || '.csv' AS file_name,
       port_no,
       nullif(port_name, '') AS port_name,
       nullif(country_code, '') AS country_code,
       nullif(water_body, '') AS water_body,
       nullif(harbor_size, '') AS harbor_size,
       berths, channel_depth_m, lat, lon,
       nullif(remarks, '') AS remarks
FROM port_snapshots
