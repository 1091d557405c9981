SELECT asset, trade_date, days.cal_idx, ret
FROM (
    SELECT asset, unnest((SELECT list(day) FROM trading_calendar AS day), recursive := true)
    FROM daily_returns
    GROUP BY asset
) AS days
LEFT JOIN observations USING (asset, trade_date)
