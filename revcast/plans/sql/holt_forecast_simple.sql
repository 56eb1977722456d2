-- uses: _merged_series
, simple AS (
  SELECT s.region, s.bu, s.master_account_id, s.product, 0 AS t,
         c1.v AS l, c2.v - c1.v AS b
  FROM series s
  JOIN cells c1 ON c1.t = 1 AND c1.region IS NOT DISTINCT FROM s.region AND c1.bu IS NOT DISTINCT FROM s.bu
   AND c1.master_account_id IS NOT DISTINCT FROM s.master_account_id AND c1.product IS NOT DISTINCT FROM s.product
  JOIN cells c2 ON c2.t = 2 AND c2.region IS NOT DISTINCT FROM s.region AND c2.bu IS NOT DISTINCT FROM s.bu
   AND c2.master_account_id IS NOT DISTINCT FROM s.master_account_id AND c2.product IS NOT DISTINCT FROM s.product
  WHERE s.valid
  UNION ALL
  SELECT a.region, a.bu, a.master_account_id, a.product, a.t + 1,
         0.3 * c.v + 0.7 * (a.l + a.b), 0.1 * ((0.3 * c.v + 0.7 * (a.l + a.b)) - a.l) + 0.9 * a.b
  FROM simple a JOIN cells c
    ON c.region IS NOT DISTINCT FROM a.region AND c.bu IS NOT DISTINCT FROM a.bu
   AND c.master_account_id IS NOT DISTINCT FROM a.master_account_id
   AND c.product IS NOT DISTINCT FROM a.product AND c.t = a.t + 1
)
SELECT s.region, s.bu, s.master_account_id, s.product,
       CAST(DATE '2018-01-01' + INTERVAL (h.range - 1) MONTH AS DATE) AS month,
       CASE WHEN s.valid THEN a.l + h.range * a.b END AS forecast
FROM series s CROSS JOIN range(1, 13) h
LEFT JOIN simple a ON a.t = 24 AND a.region IS NOT DISTINCT FROM s.region AND a.bu IS NOT DISTINCT FROM s.bu
 AND a.master_account_id IS NOT DISTINCT FROM s.master_account_id AND a.product IS NOT DISTINCT FROM s.product
