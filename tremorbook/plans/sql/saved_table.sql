-- The earthquake table as it was saved.
SELECT * FROM earthquakes
