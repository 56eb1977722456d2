-- uses: _backtest
SELECT region, master_account_id, product, CASE WHEN t <= 21 THEN 'Train' ELSE 'Test' END AS line,
       CAST(DATE '2016-01-01' + INTERVAL (t - 1) MONTH AS DATE) AS month,
       CASE WHEN v IS NOT NULL AND NOT isnan(v) THEN v END AS value
FROM cells
UNION ALL
SELECT region, master_account_id, product, 'Holt_linear', CAST(DATE '2016-01-01' + INTERVAL (t - 1) MONTH AS DATE), holt
FROM preds
UNION ALL
SELECT region, master_account_id, product, 'Holt_Winter', CAST(DATE '2016-01-01' + INTERVAL (t - 1) MONTH AS DATE), hw
FROM preds
