-- The port snapshots with dates as days and decimals as doubles.
SELECT * REPLACE (
    CAST(snapshot_month - DATE '1970-01-01' AS INTEGER) AS snapshot_month,
    CAST(channel_depth_m AS DOUBLE) AS channel_depth_m
)
FROM port_snapshots
