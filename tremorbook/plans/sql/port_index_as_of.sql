-- The port index of the last month stored on or before each day.
WITH in_force AS (
    SELECT as_of,
           (SELECT max(snapshot_month) FROM port_snapshots WHERE snapshot_month <= as_of)
               AS snapshot_month
    FROM (VALUES (DATE '2023-06-30'), (DATE '2023-11-15'), (DATE '2024-03-01')) AS days (as_of)
)
SELECT * EXCLUDE (row_id)
FROM in_force JOIN port_snapshots USING (snapshot_month)
WHERE port_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, port_no ORDER BY row_id DESC) = 1
