-- uses: _merged_series
, pairs AS (
  SELECT c.region, c.bu, c.master_account_id, c.product, p.v AS x, c.v - p.v AS d
  FROM cells c JOIN cells p
    ON p.region IS NOT DISTINCT FROM c.region AND p.bu IS NOT DISTINCT FROM c.bu
   AND p.master_account_id IS NOT DISTINCT FROM c.master_account_id
   AND p.product IS NOT DISTINCT FROM c.product AND p.t = c.t - 1
),
fit AS (
  SELECT region, bu, master_account_id, product, regr_slope(d, x) AS slope, regr_intercept(d, x) AS icpt,
         regr_sxx(d, x) AS sxx, count(*) AS n
  FROM pairs GROUP BY ALL
),
ssr AS (
  SELECT p.region, p.bu, p.master_account_id, p.product, sum((p.d - f.icpt - f.slope * p.x) ** 2) AS ssr
  FROM pairs p JOIN fit f ON f.region IS NOT DISTINCT FROM p.region AND f.bu IS NOT DISTINCT FROM p.bu
   AND f.master_account_id IS NOT DISTINCT FROM p.master_account_id AND f.product IS NOT DISTINCT FROM p.product
  GROUP BY ALL
)
SELECT s.region, s.bu, s.master_account_id, s.product,
       CASE WHEN s.valid AND f.sxx <> 0 AND r.ssr > 1e-18 * f.sxx THEN f.slope / sqrt(r.ssr / (f.n - 2) / f.sxx) END AS tau,
       CASE WHEN s.valid THEN CAST(23 AS INTEGER) END AS nobs
FROM series s
JOIN fit f ON f.region IS NOT DISTINCT FROM s.region AND f.bu IS NOT DISTINCT FROM s.bu
 AND f.master_account_id IS NOT DISTINCT FROM s.master_account_id AND f.product IS NOT DISTINCT FROM s.product
JOIN ssr r ON r.region IS NOT DISTINCT FROM s.region AND r.bu IS NOT DISTINCT FROM s.bu
 AND r.master_account_id IS NOT DISTINCT FROM s.master_account_id AND r.product IS NOT DISTINCT FROM s.product
