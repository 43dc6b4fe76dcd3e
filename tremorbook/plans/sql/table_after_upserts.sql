-- The table after the upserts, of which the last for each key wins.
WITH last_upserts AS (
    SELECT * EXCLUDE (edit_id, issued_at, verb), issued_at AS received_at
    FROM quake_edits
    WHERE verb = 'upsert' AND unid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unid ORDER BY edit_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM earthquakes WHERE unid NOT IN (SELECT unid FROM last_upserts)
UNION ALL
SELECT *, CASE WHEN unid IN (SELECT unid FROM earthquakes) THEN 'updated' ELSE 'inserted' END
FROM last_upserts
