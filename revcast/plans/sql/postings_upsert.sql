WITH latest AS (
  SELECT DISTINCT ON (posting_id) * FROM revenue_postings ORDER BY posting_id, loaded_at DESC
)
SELECT f.master_account_id, p.product_id, br.bu_region_id, CAST(date_trunc('month', f.posting_date) AS DATE) AS month,
       sum(f.revenue) AS revenue
FROM latest f
JOIN dim_product p ON p.product_name = f.product
JOIN dim_bu b ON b.bu_name = f.bu
JOIN dim_region r ON r.region_name = f.region
JOIN dim_bu_region br ON br.bu_id = b.bu_id AND br.region_id = r.region_id
GROUP BY ALL
