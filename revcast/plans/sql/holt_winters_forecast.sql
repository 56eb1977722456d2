-- uses: _merged_series
, hw_init AS (
  SELECT region, bu, master_account_id, product,
         avg(v) FILTER (WHERE t <= 12) AS l0,
         (avg(v) FILTER (WHERE t > 12 AND t <= 24) - avg(v) FILTER (WHERE t <= 12)) / 12 AS b0,
         list(v ORDER BY t) FILTER (WHERE t <= 12) AS first_year
  FROM cells GROUP BY region, bu, master_account_id, product
),
hw AS (
  SELECT i.region, i.bu, i.master_account_id, i.product, 0 AS t, i.l0 AS l, i.b0 AS b,
         list_transform(i.first_year, lambda x: x - i.l0) AS s
  FROM hw_init i JOIN series z
    ON z.region IS NOT DISTINCT FROM i.region AND z.bu IS NOT DISTINCT FROM i.bu
   AND z.master_account_id IS NOT DISTINCT FROM i.master_account_id AND z.product IS NOT DISTINCT FROM i.product
  WHERE z.valid
  UNION ALL
  SELECT h.region, h.bu, h.master_account_id, h.product, h.t + 1,
         0.3 * (c.v - h.s[1]) + 0.7 * (h.l + h.b),
         0.1 * ((0.3 * (c.v - h.s[1]) + 0.7 * (h.l + h.b)) - h.l) + 0.9 * h.b,
         list_append(h.s[2:], 0.1 * (c.v - h.l - h.b) + 0.9 * h.s[1])
  FROM hw h JOIN cells c
    ON c.region IS NOT DISTINCT FROM h.region AND c.bu IS NOT DISTINCT FROM h.bu
   AND c.master_account_id IS NOT DISTINCT FROM h.master_account_id
   AND c.product IS NOT DISTINCT FROM h.product AND c.t = h.t + 1
)
SELECT z.region, z.bu, z.master_account_id, z.product,
       CAST(DATE '2018-01-01' + INTERVAL (k.range - 1) MONTH AS DATE) AS month,
       CASE WHEN z.valid THEN h.l + k.range * h.b + h.s[((k.range - 1) % 12) + 1] END AS forecast
FROM series z CROSS JOIN range(1, 13) k
LEFT JOIN hw h ON h.t = 24 AND h.region IS NOT DISTINCT FROM z.region AND h.bu IS NOT DISTINCT FROM z.bu
 AND h.master_account_id IS NOT DISTINCT FROM z.master_account_id AND h.product IS NOT DISTINCT FROM z.product
