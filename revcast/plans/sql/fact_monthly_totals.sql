WITH fact AS (
  SELECT br.bu_region_id, h.revenue,
         make_date(CAST(substr(h.label, 5, 4) AS INTEGER), CAST(substr(h.label, 10, 2) AS INTEGER), 1) AS date
  FROM (SELECT master_account_id, product, bu, region, COLUMNS('^rev_[0-9]{4}_[0-9]{2}$') FROM account_history)
       UNPIVOT INCLUDE NULLS (revenue FOR label IN (COLUMNS('^rev_'))) h
  JOIN dim_product p ON p.product_name = h.product
  JOIN dim_bu b ON b.bu_name = h.bu
  JOIN dim_region r ON r.region_name = h.region
  JOIN dim_bu_region br ON br.bu_id = b.bu_id AND br.region_id = r.region_id
)
SELECT r.region_name AS region, b.bu_name AS bu, f.date AS month,
       coalesce(sum(f.revenue) FILTER (WHERE f.revenue IS NOT NULL AND NOT isnan(f.revenue)), 0.0) AS revenue,
       count(*) AS fact_rows
FROM fact f JOIN dim_bu_region br ON br.bu_region_id = f.bu_region_id
JOIN dim_bu b ON b.bu_id = br.bu_id JOIN dim_region r ON r.region_id = br.region_id
GROUP BY r.region_name, b.bu_name, f.date
