-- uses: _merged_series _holt_fit
, misses AS (
  SELECT a.region, a.bu, a.master_account_id, a.product, a.t, c.v AS revenue,
         a.r - h.level0 * b.pu - h.trend0 * b.pv AS miss
  FROM runa a JOIN basis b USING (t)
  JOIN holt h ON h.region IS NOT DISTINCT FROM a.region AND h.bu IS NOT DISTINCT FROM a.bu
   AND h.master_account_id IS NOT DISTINCT FROM a.master_account_id AND h.product IS NOT DISTINCT FROM a.product
  JOIN cells c ON c.region IS NOT DISTINCT FROM a.region AND c.bu IS NOT DISTINCT FROM a.bu
   AND c.master_account_id IS NOT DISTINCT FROM a.master_account_id AND c.product IS NOT DISTINCT FROM a.product AND c.t = a.t
  WHERE a.t >= 1 AND NOT h.all_zero
),
scored AS (
  SELECT *, sqrt(sum(miss * miss) OVER (PARTITION BY region, bu, master_account_id, product) / 22) AS s FROM misses
)
SELECT region, bu, master_account_id, product, make_date(CAST(2016 + (t - 1) // 12 AS INTEGER), CAST((t - 1) % 12 + 1 AS INTEGER), 1) AS month,
       revenue, revenue - miss AS expected, miss / s AS score
FROM scored WHERE abs(miss) > 3 * s AND abs(miss) >= 0.01
