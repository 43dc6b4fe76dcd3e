-- The size and flaws of every calendar month from the first stored to the last.
WITH calendar AS (
    SELECT CAST(
        unnest(generate_series(min(snapshot_month), max(snapshot_month), INTERVAL 1 MONTH)) AS DATE
    ) AS snapshot_month
    FROM port_snapshots
),
listed AS (
    SELECT *,
           count(*) OVER (PARTITION BY snapshot_month, port_no) AS copies,
           coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0), false) AS located
    FROM port_snapshots
)
SELECT snapshot_month,
       count(row_id) AS row_count,
       count(DISTINCT port_no) AS port_count,
       count(row_id) - count(port_no) AS null_port_rows,
       count(DISTINCT port_no) FILTER (copies > 1) AS repeated_ports,
       count(row_id) FILTER (NOT located) AS unlocated_rows,
       count(row_id) - lag(count(row_id)) OVER (ORDER BY snapshot_month) AS row_change
FROM calendar LEFT JOIN listed USING (snapshot_month)
GROUP BY snapshot_month
