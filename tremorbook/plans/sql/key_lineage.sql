-- Each change of a key, followed to the end of its chain.
WITH RECURSIVE renames AS (
    SELECT lsn, old_unid, new_row.unid AS new_unid
    FROM row_changes
    WHERE schema_name = 'public' AND table_name = 'earthquakes'
      AND verb = 'update' AND old_unid <> new_row.unid
),
linked AS (
    SELECT *,
           (SELECT min(lsn) FROM renames AS n WHERE n.old_unid = r.new_unid AND n.lsn > r.lsn)
               AS successor
    FROM renames AS r
),
chains AS (
    SELECT lsn, old_unid, new_unid, new_unid AS final_unid, lsn AS final_lsn,
           CAST(1 AS BIGINT) AS hops
    FROM linked
    WHERE successor IS NULL
    UNION ALL
    SELECT l.lsn, l.old_unid, l.new_unid, c.final_unid, c.final_lsn, c.hops + 1
    FROM linked AS l JOIN chains AS c ON c.lsn = l.successor
)
SELECT * FROM chains
