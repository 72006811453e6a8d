SELECT seq, arrived_at, payload
FROM clean_messages
QUALIFY (epoch_us(arrived_at) - lag(epoch_us(arrived_at)) OVER (PARTITION BY payload ORDER BY arrived_at, seq)
         <= 600000000) IS NOT TRUE
