SELECT asset, count(*) AS n_days, count(ret) AS n_returns,
       CASE WHEN min(ret) < max(ret) THEN avg(ret) / stddev_samp(ret) * sqrt(252) END AS sharpe,
       CASE WHEN product(1 + ret) >= 0 THEN pow(product(1 + ret), 252 / count(*)) - 1 END AS annual_return,
       stddev_samp(ret) * sqrt(252) AS annual_volatility,
       min(equity / peak - 1) AS max_drawdown,
       avg(ret) * sqrt(252) / nullif(sqrt(avg(if(ret > 0, 0, ret * ret))), 0) AS sortino,
       annual_return / nullif(abs(max_drawdown), 0) AS calmar
FROM (
    SELECT asset, ret, equity, greatest(max(equity) OVER (PARTITION BY asset ORDER BY trade_date), 1) AS peak
    FROM merge_returns JOIN equity_curve USING (asset, trade_date)
)
GROUP BY asset
