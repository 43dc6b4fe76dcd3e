-- Each key's changes, grouped into runs without a pause of more than 30 minutes.
WITH changes AS (
    SELECT CASE WHEN verb = 'delete' THEN old_unid ELSE new_row.unid END AS unid,
           lsn, committed_at, verb
    FROM row_changes
    WHERE schema_name = 'public' AND table_name = 'earthquakes'
),
pauses AS (
    SELECT *,
           epoch_us(committed_at) - epoch_us(lag(committed_at) OVER in_time) > 1800000000 AS opens
    FROM changes
    WHERE unid IS NOT NULL
    WINDOW in_time AS (PARTITION BY unid ORDER BY committed_at, lsn)
),
numbered AS (
    SELECT *,
           count(*) FILTER (opens) OVER (PARTITION BY unid ORDER BY committed_at, lsn) AS session
    FROM pauses
)
SELECT unid,
       min(committed_at) AS session_start,
       max(committed_at) AS session_end,
       count(*) AS changes,
       arg_max(verb, lsn) AS last_verb
FROM numbered
GROUP BY unid, session
