-- The saved rows, with a null seq, and the feed's writes. Each has the change that it makes, if any.
WITH writes AS (
    SELECT NULL::BIGINT AS seq, false AS is_delete, * FROM earthquakes
    UNION ALL BY NAME
    SELECT * EXCLUDE (outcome) FROM feed_events WHERE unid IS NOT NULL
)
SELECT *, lead(true) OVER along IS NULL AS is_last, lead(seq) OVER along AS next_seq, CASE
    WHEN lag(NOT is_delete) OVER along THEN CASE WHEN is_delete THEN 'd' ELSE 'u' END
    WHEN seq IS NOT NULL AND NOT is_delete THEN 'c'
END AS op
FROM writes
WINDOW along AS (PARTITION BY unid ORDER BY seq NULLS FIRST)
