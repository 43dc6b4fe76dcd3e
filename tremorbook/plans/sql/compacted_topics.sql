-- The last record of each key, unless it is a tombstone.
SELECT *
FROM topic_records
WHERE "key" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, "key" ORDER BY log_offset DESC) = 1
    AND "value" IS NOT NULL
