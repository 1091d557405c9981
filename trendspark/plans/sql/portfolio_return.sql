SELECT *, CASE WHEN port_ret IS NOT NULL THEN product(1 + port_ret) OVER so_far END AS equity,
       coalesce(product(1 + port_ret) OVER so_far, 1) - 1 AS cum_ret
FROM (
    SELECT variant, trade_date, count(strat_ret) AS n_assets, avg(strat_ret) AS port_ret
    FROM (SELECT unnest(['same_day', 'lagged']) AS variant, trade_date FROM trading_calendar)
    LEFT JOIN vol_target_return USING (variant, trade_date)
    GROUP BY variant, trade_date
)
WINDOW so_far AS (PARTITION BY variant ORDER BY trade_date)
