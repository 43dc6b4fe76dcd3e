SELECT * EXCLUDE (seq, is_delete, is_last, next_seq, op) FROM feed_writes
WHERE is_last AND NOT is_delete
