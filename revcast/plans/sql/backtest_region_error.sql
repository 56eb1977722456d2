-- uses: _backtest
, per_method AS (
  SELECT region, method, count(rmse) AS series, sum(rmse) AS total_error, avg(rmse) AS mean_error
  FROM rmse_long GROUP BY region, method
)
SELECT p.region, p.method, p.series, p.total_error, p.mean_error,
       CASE WHEN p.method = 'Holt-Winters'
            THEN coalesce(p.total_error < o.total_error, o.total_error IS NULL AND p.total_error IS NOT NULL)
            ELSE NOT coalesce(o.total_error < p.total_error, p.total_error IS NULL AND o.total_error IS NOT NULL) END AS best
FROM per_method p JOIN per_method o ON o.region IS NOT DISTINCT FROM p.region AND o.method <> p.method
