SELECT ((row_no - 1) // 60)::INT AS sheet, line_no::INT AS line_no,
       ['Asset', 'Start', 'Mean', 'Std', 'Skew', 'Kurt', 'Sharpe Ratio', 'ASSET_CLASS', 'FUTURES'][line_no + 1]
           AS statistic,
       list([asset, start_date::VARCHAR, NULL, NULL, NULL, NULL, NULL, asset_class, description][line_no + 1]
            ORDER BY row_no) FILTER (line_no NOT BETWEEN 2 AND 6) AS texts,
       list([mean, std, skew, kurt, sharpe][line_no - 1] ORDER BY row_no) FILTER (line_no BETWEEN 2 AND 6) AS numbers
FROM (SELECT *, unnest(range(9)) AS line_no FROM asset_summary)
GROUP BY sheet, line_no
