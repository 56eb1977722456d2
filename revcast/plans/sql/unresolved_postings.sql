WITH pairs AS (
  SELECT DISTINCT b.bu_name, r.region_name FROM dim_bu_region br
  JOIN dim_bu b ON b.bu_id = br.bu_id JOIN dim_region r ON r.region_id = br.region_id
),
flags AS (
  SELECT f.*, EXISTS (SELECT 1 FROM dim_product p WHERE p.product_name = f.product) AS product_ok,
         EXISTS (SELECT 1 FROM pairs x WHERE x.bu_name = f.bu AND x.region_name = f.region) AS pair_ok
  FROM revenue_postings f
)
SELECT posting_id, loaded_at, region, bu, product,
       CASE WHEN NOT product_ok AND pair_ok THEN 'product' WHEN product_ok AND NOT pair_ok THEN 'bu_region' ELSE 'both' END AS reason
FROM flags WHERE NOT (product_ok AND pair_ok)
