SELECT asset, trade_date,
       max(deviation) FILTER (kind = 'observation') AS std_observation,
       max(deviation) FILTER (kind = 'calendar') AS std_calendar
FROM weighted_deviations
GROUP BY asset, trade_date
