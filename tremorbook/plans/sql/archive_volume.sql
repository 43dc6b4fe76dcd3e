-- What each topic and day holds once repeated records count once.
SELECT topic,
       CAST(logged_at AS DATE) AS log_date,
       count(*) AS records,
       count(*) - count("value") AS tombstones,
       CAST(coalesce(sum(octet_length("value")), 0) AS BIGINT) AS value_bytes,
       min(log_offset) AS first_offset,
       max(log_offset) AS last_offset
FROM (SELECT DISTINCT * FROM topic_records)
GROUP BY ALL
