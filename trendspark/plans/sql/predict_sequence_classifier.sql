SELECT model_id, trade_date, asset, probability, prediction FROM lstm_memories
