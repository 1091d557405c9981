SELECT asset, trade_date, price, list_avg([y_8, y_16, y_32]) AS trend,
       trend * exp(-trend * trend / 4) / 0.89 AS position
FROM normalized_macd JOIN price_index USING (asset, trade_date)
