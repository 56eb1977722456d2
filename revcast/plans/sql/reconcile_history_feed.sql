WITH h AS (SELECT region, bu, master_account_id, product, strptime(m, 'rev_%Y_%m')::DATE AS month, CASE WHEN isnan(v) THEN 0 ELSE coalesce(v, 0) END AS b
           FROM account_history UNPIVOT INCLUDE NULLS (v FOR m IN (COLUMNS('rev_.*')))),
p AS (SELECT region, bu, master_account_id, product, date_trunc('month', posting_date)::DATE AS month,
             CASE WHEN isnan(revenue) THEN 0 ELSE coalesce(revenue, 0) END AS r FROM (SELECT * FROM (SELECT DISTINCT * FROM revenue_postings) QUALIFY row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC) = 1) WHERE year(posting_date) IN (2016, 2017)),
cells AS (SELECT region, bu, master_account_id, product, month, sum(b) AS booked, sum(r) AS posted
          FROM (SELECT *, 0 AS r FROM h UNION ALL SELECT region, bu, master_account_id, product, month, 0, r FROM p)
          GROUP BY ALL),
sides AS (SELECT region, bu, master_account_id, product, max(s) AS hi, min(s) AS lo FROM (
          SELECT region, bu, master_account_id, product, 'history' AS s FROM h UNION ALL
          SELECT region, bu, master_account_id, product, 'feed' FROM p) GROUP BY ALL)
SELECT c.*, CASE WHEN hi = lo THEN hi ELSE 'both' END AS found_in FROM cells c JOIN sides s
  ON c.region IS NOT DISTINCT FROM s.region AND c.bu IS NOT DISTINCT FROM s.bu
 AND c.master_account_id IS NOT DISTINCT FROM s.master_account_id AND c.product IS NOT DISTINCT FROM s.product
WHERE abs(booked - posted) >= 0.005
