WITH latest AS (
  SELECT DISTINCT ON (posting_id) * FROM revenue_postings ORDER BY posting_id, loaded_at DESC
),
keys AS (SELECT DISTINCT region, bu, master_account_id, product FROM latest),
months AS (SELECT CAST(DATE '2016-01-01' + INTERVAL (i) MONTH AS DATE) AS month FROM range(0, 24) t(i)),
sums AS (
  SELECT region, bu, master_account_id, product, CAST(date_trunc('month', posting_date) AS DATE) AS month,
         sum(revenue) AS revenue
  FROM latest GROUP BY ALL
),
filled AS (
  SELECT k.region, k.bu, k.master_account_id, k.product, strftime(m.month, 'rev_%Y_%m') AS label,
         coalesce(s.revenue, 0.0) AS revenue
  FROM keys k CROSS JOIN months m
  LEFT JOIN sums s ON s.region IS NOT DISTINCT FROM k.region AND s.bu IS NOT DISTINCT FROM k.bu
   AND s.master_account_id IS NOT DISTINCT FROM k.master_account_id AND s.product IS NOT DISTINCT FROM k.product
   AND s.month = m.month
)
PIVOT filled ON label USING first(revenue) GROUP BY region, bu, master_account_id, product
