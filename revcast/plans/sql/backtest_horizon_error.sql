-- uses: _backtest
, aligned AS (
  SELECT m.method, p.t, CAST(DATE '2016-01-01' + INTERVAL (p.t - 1) MONTH AS DATE) AS month,
         CASE m.method WHEN 'Holt-Linear' THEN p.holt ELSE p.hw END - CASE WHEN p.valid THEN c.v END AS err
  FROM preds p CROSS JOIN (VALUES ('Holt-Linear'), ('Holt-Winters')) m(method)
  JOIN cells c ON c.region IS NOT DISTINCT FROM p.region AND c.master_account_id IS NOT DISTINCT FROM p.master_account_id
   AND c.product IS NOT DISTINCT FROM p.product AND c.t = p.t
)
SELECT method, month, CAST(t - 21 AS INTEGER) AS months_ahead, count(err) AS series,
       sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae, avg(err) AS bias
FROM aligned GROUP BY method, month, t
