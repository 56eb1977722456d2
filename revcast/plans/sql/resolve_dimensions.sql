SELECT f.posting_id, f.master_account_id, p.product_id, br.bu_region_id, f.posting_date, f.revenue, f.loaded_at
FROM revenue_postings f
JOIN dim_product p ON p.product_name = f.product
JOIN dim_bu b ON b.bu_name = f.bu
JOIN dim_region r ON r.region_name = f.region
JOIN dim_bu_region br ON br.bu_id = b.bu_id AND br.region_id = r.region_id
