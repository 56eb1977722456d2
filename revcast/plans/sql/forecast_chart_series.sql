-- uses: _merged_series _holt_fit
SELECT region, bu, master_account_id, product, 'Train' AS line,
       CAST(DATE '2016-01-01' + INTERVAL (t - 1) MONTH AS DATE) AS month, v AS value
FROM cells
UNION ALL
SELECT region, bu, master_account_id, product, 'Holt-Linear',
       CAST(DATE '2018-01-01' + INTERVAL (h - 1) MONTH AS DATE), level + h * trend
FROM holt CROSS JOIN horizon WHERE valid AND NOT all_zero
