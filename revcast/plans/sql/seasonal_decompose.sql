-- uses: _merged_series
, trended AS (
  SELECT c.*, CASE WHEN c.t BETWEEN 7 AND 18 THEN (
      SELECT sum(CASE WHEN abs(w.t - c.t) = 6 THEN 0.5 * w.v ELSE w.v END) / 12
      FROM cells w
      WHERE w.region IS NOT DISTINCT FROM c.region AND w.bu IS NOT DISTINCT FROM c.bu
        AND w.master_account_id IS NOT DISTINCT FROM c.master_account_id
        AND w.product IS NOT DISTINCT FROM c.product AND abs(w.t - c.t) <= 6) END AS trend
  FROM cells c
),
raw AS (
  SELECT region, bu, master_account_id, product, (t - 1) % 12 AS pos, avg(v - trend) AS raw
  FROM trended WHERE trend IS NOT NULL GROUP BY ALL
),
seasonal AS (
  SELECT region, bu, master_account_id, product, pos,
         raw - avg(raw) OVER (PARTITION BY region, bu, master_account_id, product) AS seasonal
  FROM raw
)
SELECT t.region, t.bu, t.master_account_id, t.product,
       CAST(DATE '2016-01-01' + INTERVAL (t.t - 1) MONTH AS DATE) AS month, t.v AS observed,
       CASE WHEN s2.valid THEN t.trend END AS trend,
       CASE WHEN s2.valid THEN s.seasonal END AS seasonal,
       CASE WHEN s2.valid THEN t.v - t.trend - s.seasonal END AS resid
FROM trended t
JOIN series s2 ON s2.region IS NOT DISTINCT FROM t.region AND s2.bu IS NOT DISTINCT FROM t.bu
 AND s2.master_account_id IS NOT DISTINCT FROM t.master_account_id AND s2.product IS NOT DISTINCT FROM t.product
LEFT JOIN seasonal s ON s.region IS NOT DISTINCT FROM t.region AND s.bu IS NOT DISTINCT FROM t.bu
 AND s.master_account_id IS NOT DISTINCT FROM t.master_account_id AND s.product IS NOT DISTINCT FROM t.product
 AND s.pos = (t.t - 1) % 12
