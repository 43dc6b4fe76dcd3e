-- The table after the inserts, of which only the first for each new key takes effect.
SELECT *, CAST(NULL AS BIGINT) AS edit_id FROM earthquakes
UNION ALL
SELECT * EXCLUDE (edit_id, issued_at, verb), issued_at, edit_id
FROM quake_edits
WHERE verb = 'insert' AND unid IS NOT NULL AND unid NOT IN (SELECT unid FROM earthquakes)
QUALIFY row_number() OVER (PARTITION BY unid ORDER BY edit_id) = 1
