-- Month cells of every series: rows sharing (region, bu, master_account_id,
-- product) summed month by month, NULL when any merged cell is NULL.
-- t = 1 for 2016-01 ... 24 for 2017-12.
cells AS (
  SELECT region, bu, master_account_id, product,
         (CAST(substr(label, 5, 4) AS INTEGER) - 2016) * 12 + CAST(substr(label, 10, 2) AS INTEGER) AS t,
         CASE WHEN count(*) = count(v) THEN sum(v) END AS v
  FROM (SELECT region, bu, master_account_id, product, COLUMNS('^rev_[0-9]{4}_[0-9]{2}$') FROM account_history)
       UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^rev_')))
  GROUP BY region, bu, master_account_id, product, label
),
series AS (
  SELECT region, bu, master_account_id, product,
         bool_and(v IS NOT NULL AND NOT isnan(v)) AS valid,
         bool_and(coalesce(v = 0, false)) AS all_zero
  FROM cells GROUP BY region, bu, master_account_id, product
)
