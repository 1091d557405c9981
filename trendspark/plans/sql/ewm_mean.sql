WITH RECURSIVE
    prices AS MATERIALIZED (
        SELECT asset, trade_date, obs_idx, price FROM observations JOIN price_index USING (asset, trade_date)
    ),
    decayed AS (
        SELECT asset, trade_date, obs_idx, unnest([8, 16, 24, 32, 48, 96]) AS scale,
               price AS total, 1::DOUBLE AS weight
        FROM prices
        WHERE obs_idx = 0
        UNION ALL
        SELECT today.asset, today.trade_date, today.obs_idx, scale,
               total * (1 - 1 / scale) + price, weight * (1 - 1 / scale) + 1
        FROM decayed JOIN prices AS today ON today.asset = decayed.asset AND today.obs_idx = decayed.obs_idx + 1
    )
SELECT asset, trade_date,
       max(total / weight) FILTER (scale = 8) AS mean_8,
       max(total / weight) FILTER (scale = 16) AS mean_16,
       max(total / weight) FILTER (scale = 24) AS mean_24,
       max(total / weight) FILTER (scale = 32) AS mean_32,
       max(total / weight) FILTER (scale = 48) AS mean_48,
       max(total / weight) FILTER (scale = 96) AS mean_96
FROM decayed
GROUP BY asset, trade_date
