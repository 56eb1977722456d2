-- uses: _merged_series _holt_fit
, signed AS (
  SELECT region, bu, master_account_id, product, h,
         CASE WHEN all_zero OR NOT valid THEN 0.0 ELSE level + h * trend END AS f
  FROM holt CROSS JOIN horizon
),
signed_year AS (
  SELECT region, bu, master_account_id, product, sum(f) AS s FROM signed GROUP BY region, bu, master_account_id, product
),
signed_groups AS (SELECT region, bu, sum(s) AS total FROM signed_year GROUP BY region, bu)
PIVOT (
  SELECT c.region, c.bu, c.master_account_id, c.product, 'rev_2018_' || lpad(CAST(c.h AS VARCHAR), 2, '0') AS label,
         CASE WHEN y.s = 0 OR g.total = 0 THEN 0.0 ELSE c.f * coalesce(gl.rev_2018_to_be_allocated, 0.0) / g.total END AS target
  FROM signed c
  JOIN signed_year y ON y.region IS NOT DISTINCT FROM c.region AND y.bu IS NOT DISTINCT FROM c.bu
   AND y.master_account_id IS NOT DISTINCT FROM c.master_account_id AND y.product IS NOT DISTINCT FROM c.product
  JOIN signed_groups g ON g.region IS NOT DISTINCT FROM c.region AND g.bu IS NOT DISTINCT FROM c.bu
  LEFT JOIN revenue_goals gl ON gl.region = c.region AND gl.bu = c.bu
) ON label USING first(target) GROUP BY region, bu, master_account_id, product
