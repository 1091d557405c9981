SELECT model_id, trade_date, asset,
       CASE WHEN trade_date < DATE '2023-07-01' THEN 1 WHEN trade_date < DATE '2024-01-01' THEN 2 ELSE 3 END AS run_no,
       n_seen, hidden, cell, probability, prediction
FROM lstm_memories
