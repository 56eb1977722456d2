-- uses: _merged_series _holt_fit _hw_grid _backtest_by_unit
, choice AS (
  SELECT region, bu, master_account_id, product,
         CASE WHEN coalesce(max(rmse) FILTER (WHERE method = 'Holt-Winters') < max(rmse) FILTER (WHERE method = 'Holt-Linear'), false)
              THEN 'Holt-Winters' ELSE 'Holt-Linear' END AS method
  FROM bt4_rmse_long GROUP BY region, bu, master_account_id, product
),
chosen AS (
  SELECT c.region, c.bu, c.master_account_id, c.product, ch.method,
         'rev_2018_' || lpad(CAST(c.h AS VARCHAR), 2, '0') AS label,
         CASE WHEN ch.method = 'Holt-Winters' THEN w.f ELSE c.f END AS f
  FROM clamped c
  JOIN choice ch ON ch.region IS NOT DISTINCT FROM c.region AND ch.bu IS NOT DISTINCT FROM c.bu
   AND ch.master_account_id IS NOT DISTINCT FROM c.master_account_id AND ch.product IS NOT DISTINCT FROM c.product
  JOIN hw_clamped w ON w.region IS NOT DISTINCT FROM c.region AND w.bu IS NOT DISTINCT FROM c.bu
   AND w.master_account_id IS NOT DISTINCT FROM c.master_account_id AND w.product IS NOT DISTINCT FROM c.product
   AND w.h = c.h
)
PIVOT chosen ON label USING first(f) GROUP BY region, bu, master_account_id, product, method
