-- The log entries of the included tables, each with its topic.
SELECT lsn,
       'cdc.' || schema_name || '.' || table_name AS topic,
       verb,
       CASE WHEN verb = 'delete' THEN old_unid ELSE new_row.unid END AS unid
FROM row_changes
WHERE regexp_full_match(
    schema_name || '.' || table_name, 'public\.earthquakes|archive\.earthquakes_[0-9]+'
)
