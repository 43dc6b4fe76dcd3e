-- Frames whose text had arrived before.
SELECT seq,
       first_value(seq) OVER copies AS first_seq,
       row_number() OVER copies AS copy_no,
       epoch_us(received_at) - epoch_us(first_value(received_at) OVER copies) AS delay_us
FROM feed_frames
WINDOW copies AS (PARTITION BY frame ORDER BY seq)
QUALIFY copy_no > 1
