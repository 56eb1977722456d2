-- uses: _merged_series _holt_fit
SELECT region, bu, master_account_id, product,
       CAST(DATE '2018-01-01' + INTERVAL (h - 1) MONTH AS DATE) AS month,
       CASE WHEN all_zero THEN 0.0 WHEN valid THEN level + h * trend END AS forecast
FROM holt CROSS JOIN horizon
