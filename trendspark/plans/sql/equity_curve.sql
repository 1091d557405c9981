SELECT asset, trade_date,
       CASE WHEN ret IS NOT NULL THEN product(1 + ret) OVER so_far END AS equity,
       coalesce(product(1 + ret) OVER so_far, 1) - 1 AS cum_ret
FROM merge_returns
WINDOW so_far AS (PARTITION BY asset ORDER BY trade_date)
