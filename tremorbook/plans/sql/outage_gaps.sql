-- Silences of more than ten minutes between two frames in a row.
SELECT lag(seq) OVER arrival AS before_seq,
       seq AS after_seq,
       lag(received_at) OVER arrival AS gap_start,
       received_at AS gap_end,
       epoch_us(received_at) - epoch_us(lag(received_at) OVER arrival) AS gap_us
FROM feed_frames
WINDOW arrival AS (ORDER BY seq)
QUALIFY gap_us > 600000000
