SELECT asset, n_rows, n_records, n_undated, n_days, coalesce(n_obs, 0) AS n_obs, start_date, end_date,
       coalesce(span - n_obs, 0) AS n_gaps
FROM (
    SELECT asset, count(*) AS n_rows, count(DISTINCT record_id) AS n_records,
           count(DISTINCT record_id) FILTER (trade_date IS NULL) AS n_undated,
           count(DISTINCT trade_date) AS n_days
    FROM daily_returns
    GROUP BY asset
)
LEFT JOIN (
    SELECT asset, count(*) AS n_obs, min(trade_date) AS start_date, max(trade_date) AS end_date,
           max(cal_idx) - min(cal_idx) + 1 AS span
    FROM observations
    GROUP BY asset
) USING (asset)
