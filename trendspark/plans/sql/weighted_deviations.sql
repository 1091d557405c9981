WITH RECURSIVE decayed AS (
    SELECT asset, trade_date, obs_idx, cal_idx, unnest(['observation', 'calendar', 'ex_ante']) AS kind,
           1::DOUBLE AS weight, 1::DOUBLE AS squared_weight, ret AS mean, 0::DOUBLE AS scatter
    FROM observations
    WHERE obs_idx = 0
    UNION ALL
    SELECT asset, trade_date, obs_idx, cal_idx, kind, weight * decay + 1, squared_weight * decay * decay + 1,
           mean + (ret - mean) / (weight * decay + 1),
           scatter * decay + (ret - mean) * (ret - mean) * weight * decay / (weight * decay + 1)
    FROM (
        SELECT today.*, kind, weight, squared_weight, mean, scatter,
               CASE kind WHEN 'observation' THEN 59 / 61
                         WHEN 'calendar' THEN pow(59 / 61, today.cal_idx - decayed.cal_idx)
                         ELSE 60 / 61 END AS decay
        FROM decayed JOIN observations AS today ON today.asset = decayed.asset AND today.obs_idx = decayed.obs_idx + 1
    )
)
SELECT asset, trade_date, kind, sqrt(weight * scatter / nullif(weight * weight - squared_weight, 0)) AS deviation
FROM decayed
