-- The table without the keys that delete statements name.
SELECT *
FROM earthquakes AS q
WHERE NOT EXISTS (SELECT 1 FROM quake_edits AS e WHERE e.verb = 'delete' AND e.unid = q.unid)
