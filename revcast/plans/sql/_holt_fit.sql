-- Holt's linear method, alpha 0.3, beta 0.1, with the start (level0, trend0)
-- that minimises the squared one-step errors. The errors are affine in the
-- start: run the recursion once on the series from (0, 0) (residual r) and
-- twice on a zero series from (1, 0) and (0, 1) (predictions pu, pv), then
-- solve the 2 x 2 normal equations.
basis AS (
  SELECT 0 AS t, 1.0::DOUBLE AS lu, 0.0::DOUBLE AS tu, 0.0::DOUBLE AS lv, 1.0::DOUBLE AS tv,
         NULL::DOUBLE AS pu, NULL::DOUBLE AS pv
  UNION ALL
  SELECT t + 1, 0.7 * (lu + tu), 0.1 * (0.7 * (lu + tu) - lu) + 0.9 * tu,
         0.7 * (lv + tv), 0.1 * (0.7 * (lv + tv) - lv) + 0.9 * tv, lu + tu, lv + tv
  FROM basis WHERE t < 24
),
runa AS (
  SELECT region, bu, master_account_id, product, 0 AS t, 0.0::DOUBLE AS l, 0.0::DOUBLE AS b, NULL::DOUBLE AS r
  FROM series WHERE valid
  UNION ALL
  SELECT a.region, a.bu, a.master_account_id, a.product, a.t + 1,
         0.3 * c.v + 0.7 * (a.l + a.b),
         0.1 * ((0.3 * c.v + 0.7 * (a.l + a.b)) - a.l) + 0.9 * a.b,
         c.v - (a.l + a.b)
  FROM runa a JOIN cells c
    ON c.region IS NOT DISTINCT FROM a.region AND c.bu IS NOT DISTINCT FROM a.bu
   AND c.master_account_id IS NOT DISTINCT FROM a.master_account_id
   AND c.product IS NOT DISTINCT FROM a.product AND c.t = a.t + 1
),
holt_start AS (
  SELECT region, bu, master_account_id, product,
         (sum(pu * r) * sum(pv * pv) - sum(pv * r) * sum(pu * pv)) / (sum(pu * pu) * sum(pv * pv) - sum(pu * pv) * sum(pu * pv)) AS level0,
         (sum(pv * r) * sum(pu * pu) - sum(pu * r) * sum(pu * pv)) / (sum(pu * pu) * sum(pv * pv) - sum(pu * pv) * sum(pu * pv)) AS trend0
  FROM runa JOIN basis USING (t) WHERE t >= 1
  GROUP BY region, bu, master_account_id, product
),
holt AS (
  SELECT s.region, s.bu, s.master_account_id, s.product, h.level0, h.trend0,
         a.l + h.level0 * bs.lu + h.trend0 * bs.lv AS level,
         a.b + h.level0 * bs.tu + h.trend0 * bs.tv AS trend,
         s.valid, s.all_zero
  FROM series s
  LEFT JOIN holt_start h
    ON h.region IS NOT DISTINCT FROM s.region AND h.bu IS NOT DISTINCT FROM s.bu
   AND h.master_account_id IS NOT DISTINCT FROM s.master_account_id AND h.product IS NOT DISTINCT FROM s.product
  LEFT JOIN runa a
    ON a.region IS NOT DISTINCT FROM s.region AND a.bu IS NOT DISTINCT FROM s.bu
   AND a.master_account_id IS NOT DISTINCT FROM s.master_account_id AND a.product IS NOT DISTINCT FROM s.product
   AND a.t = 24
  LEFT JOIN basis bs ON bs.t = 24
),
horizon AS (SELECT range AS h FROM range(1, 13)),
clamped AS (
  SELECT region, bu, master_account_id, product, h,
         greatest(CASE WHEN all_zero OR NOT valid THEN 0.0 ELSE level + h * trend END, 0.0) AS f
  FROM holt CROSS JOIN horizon
),
year_totals AS (
  SELECT region, bu, master_account_id, product, sum(f) AS s FROM clamped
  GROUP BY region, bu, master_account_id, product
),
group_totals AS (
  SELECT region, bu, sum(s) AS total FROM year_totals GROUP BY region, bu
),
goal AS (
  SELECT y.region, y.bu, y.master_account_id, y.product, y.s, g.total,
         coalesce(gl.rev_2018_to_be_allocated, 0.0) AS goal
  FROM year_totals y
  JOIN group_totals g ON g.region IS NOT DISTINCT FROM y.region AND g.bu IS NOT DISTINCT FROM y.bu
  LEFT JOIN revenue_goals gl ON gl.region = y.region AND gl.bu = y.bu
)
