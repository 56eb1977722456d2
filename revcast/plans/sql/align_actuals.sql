-- uses: _backtest
SELECT p.region, p.master_account_id, p.product, m.method,
       CAST(DATE '2016-01-01' + INTERVAL (p.t - 1) MONTH AS DATE) AS month,
       CASE WHEN p.valid THEN c.v END AS actual,
       CASE m.method WHEN 'Holt-Linear' THEN p.holt ELSE p.hw END AS predicted
FROM preds p CROSS JOIN (VALUES ('Holt-Linear'), ('Holt-Winters')) m(method)
JOIN cells c ON c.region IS NOT DISTINCT FROM p.region AND c.master_account_id IS NOT DISTINCT FROM p.master_account_id
 AND c.product IS NOT DISTINCT FROM p.product AND c.t = p.t
