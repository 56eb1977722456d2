-- Backtest series leave the business unit out.
WITH cells AS (
  SELECT region, master_account_id, product,
         (CAST(substr(label, 5, 4) AS INTEGER) - 2016) * 12 + CAST(substr(label, 10, 2) AS INTEGER) AS t,
         CASE WHEN count(*) = count(v) THEN sum(v) END AS v
  FROM (SELECT region, master_account_id, product, COLUMNS('^rev_[0-9]{4}_[0-9]{2}$') FROM account_history)
       UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^rev_')))
  GROUP BY region, master_account_id, product, label
)
SELECT region, master_account_id, product,
       list(v ORDER BY t) FILTER (WHERE t <= 21) AS train,
       list(v ORDER BY t) FILTER (WHERE t > 21) AS test
FROM cells GROUP BY region, master_account_id, product
