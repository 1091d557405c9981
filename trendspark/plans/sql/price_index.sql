-- A windowed product multiplies in a different order on every row, so equal prices would differ in their last digit.
WITH RECURSIVE grown AS (
    SELECT asset, trade_date, obs_idx, 1 + ret AS growth FROM observations WHERE obs_idx = 0
    UNION ALL
    SELECT today.asset, today.trade_date, today.obs_idx, growth * (1 + ret)
    FROM grown JOIN observations AS today ON today.asset = grown.asset AND today.obs_idx = grown.obs_idx + 1
)
SELECT asset, trade_date, if(obs_idx = 0, 1, growth) AS price,
       price / nullif(lag(price) OVER (PARTITION BY asset ORDER BY trade_date), 0) - 1 AS pct_change
FROM grown
