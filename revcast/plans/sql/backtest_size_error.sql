-- uses: _backtest
, votes AS (
  SELECT region, master_account_id, product, account_size, count(*) AS c FROM account_history
  WHERE account_size IS NOT NULL GROUP BY ALL
), sizes AS (
  SELECT region, master_account_id, product, account_size FROM (
    SELECT *, row_number() OVER (PARTITION BY region, master_account_id, product ORDER BY c DESC, account_size) AS rn
    FROM votes
  ) WHERE rn = 1
), per_method AS (
  SELECT coalesce(s.account_size, 'Unknown') AS account_size, r.method,
         count(r.rmse) AS series, sum(r.rmse) AS total_error, avg(r.rmse) AS mean_error
  FROM rmse_long r LEFT JOIN sizes s ON s.region IS NOT DISTINCT FROM r.region
   AND s.master_account_id IS NOT DISTINCT FROM r.master_account_id AND s.product IS NOT DISTINCT FROM r.product
  GROUP BY 1, 2
)
SELECT p.account_size, p.method, p.series, p.total_error, p.mean_error,
       CASE WHEN p.method = 'Holt-Winters'
            THEN coalesce(p.total_error < o.total_error, o.total_error IS NULL AND p.total_error IS NOT NULL)
            ELSE NOT coalesce(o.total_error < p.total_error, p.total_error IS NULL AND o.total_error IS NOT NULL) END AS best
FROM per_method p JOIN per_method o ON o.account_size = p.account_size AND o.method <> p.method
