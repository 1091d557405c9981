WITH scored AS (
    SELECT 'logistic' AS family, * FROM predict_logistic
    UNION ALL SELECT 'lstm', * FROM predict_sequence_classifier
),
traded AS (
    SELECT family, model_id, asset, trade_date,
           CASE WHEN lag(obs_idx) OVER days = obs_idx - 1 AND lag(position) OVER days IS NOT NULL
                THEN ret * 0.15 / nullif(lag(std_calendar) OVER days, 0) / sqrt(252) END AS unit_ret,
           unit_ret * (2 * lag(probability) OVER days - 1) AS model, unit_ret * lag(position) OVER days AS rule
    FROM scored
    JOIN chronological_split USING (asset, trade_date)
    JOIN observations USING (asset, trade_date)
    JOIN signal_table USING (asset, trade_date)
    JOIN ewm_std USING (asset, trade_date)
    WHERE asset_split = 'test'
    WINDOW days AS (PARTITION BY family, model_id ORDER BY trade_date)
),
grown AS (
    SELECT *, product(1 + r) OVER (PARTITION BY family, model_id, strategy ORDER BY trade_date) AS equity
    FROM traded UNPIVOT INCLUDE NULLS (r FOR strategy IN (model, rule))
)
SELECT family, model_id, strategy, asset, count(*) AS n_days, count(r) AS n_returns,
       CASE WHEN min(r) < max(r) THEN avg(r) / stddev_samp(r) * sqrt(252) END AS sharpe,
       CASE WHEN product(1 + r) >= 0 THEN pow(product(1 + r), 252 / count(*)) - 1 END AS annual_return,
       stddev_samp(r) * sqrt(252) AS annual_volatility,
       min(equity / peak - 1) AS max_drawdown,
       avg(r) * sqrt(252) / nullif(sqrt(avg(if(r > 0, 0, r * r))), 0) AS sortino,
       annual_return / nullif(abs(max_drawdown), 0) AS calmar
FROM (
    SELECT *, greatest(max(equity) OVER (PARTITION BY family, model_id, strategy ORDER BY trade_date), 1) AS peak
    FROM grown
)
GROUP BY family, model_id, strategy, asset
