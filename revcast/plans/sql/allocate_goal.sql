-- uses: _merged_series _holt_fit
SELECT c.region, c.bu, c.master_account_id, c.product,
       CAST(DATE '2018-01-01' + INTERVAL (c.h - 1) MONTH AS DATE) AS month,
       CASE WHEN g.s = 0 OR g.total = 0 THEN 0.0 ELSE c.f * g.goal / g.total END AS target
FROM clamped c JOIN goal g
  ON g.region IS NOT DISTINCT FROM c.region AND g.bu IS NOT DISTINCT FROM c.bu
 AND g.master_account_id IS NOT DISTINCT FROM c.master_account_id AND g.product IS NOT DISTINCT FROM c.product
