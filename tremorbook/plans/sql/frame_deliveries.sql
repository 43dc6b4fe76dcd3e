SELECT frame.seq, frame.outcome, frame.unid, change.op,
       CASE change.op WHEN 'd' THEN 2 ELSE (change.op IS NOT NULL)::BIGINT END AS records,
       live.unid IS NOT NULL AS is_live, live.mag AS final_mag, live.received_at AS final_received_at
FROM feed_events frame
LEFT JOIN feed_writes change ON change.seq = frame.seq
LEFT JOIN (FROM feed_writes WHERE is_last AND NOT is_delete) live ON live.unid = frame.unid
