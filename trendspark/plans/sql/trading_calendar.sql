SELECT trade_date, (row_number() OVER (ORDER BY trade_date) - 1)::INT AS cal_idx
FROM daily_returns
WHERE trade_date IS NOT NULL
GROUP BY trade_date
