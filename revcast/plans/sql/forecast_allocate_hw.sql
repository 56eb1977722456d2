-- uses: _merged_series _hw_grid
PIVOT (
  SELECT c.region, c.bu, c.master_account_id, c.product, 'rev_2018_' || lpad(CAST(c.h AS VARCHAR), 2, '0') AS label,
         CASE WHEN g.s = 0 OR g.total = 0 THEN 0.0 ELSE c.f * g.goal / g.total END AS target
  FROM hw_clamped c JOIN hw_goal g
    ON g.region IS NOT DISTINCT FROM c.region AND g.bu IS NOT DISTINCT FROM c.bu
   AND g.master_account_id IS NOT DISTINCT FROM c.master_account_id AND g.product IS NOT DISTINCT FROM c.product
) ON label USING first(target) GROUP BY region, bu, master_account_id, product
