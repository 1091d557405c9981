SELECT variant, count(*) AS n_days, count(port_ret) AS n_returns,
       avg(port_ret) / nullif(stddev_samp(port_ret), 0) * sqrt(252) AS sharpe,
       CASE WHEN product(1 + port_ret) >= 0 THEN pow(product(1 + port_ret), 252 / count(*)) - 1 END AS annual_return,
       stddev_samp(port_ret) * sqrt(252) AS annual_volatility,
       min(equity / peak - 1) AS max_drawdown,
       avg(port_ret) * sqrt(252) / nullif(sqrt(avg(if(port_ret > 0, 0, port_ret * port_ret))), 0) AS sortino,
       annual_return / nullif(abs(max_drawdown), 0) AS calmar
FROM (
    SELECT *, greatest(max(equity) OVER (PARTITION BY variant ORDER BY trade_date), 1) AS peak
    FROM portfolio_return
)
GROUP BY variant
