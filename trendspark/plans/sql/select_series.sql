SELECT asset, trade_date, ret
FROM observations
WHERE asset IN (SELECT asset FROM asset_list WHERE asset_class = 'currency')
