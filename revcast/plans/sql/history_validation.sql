-- uses: _merged_series
, raw AS (
  SELECT v FROM (SELECT COLUMNS('^rev_[0-9]{4}_[0-9]{2}$') FROM account_history)
       UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^rev_')))
),
pairs AS (
  SELECT DISTINCT b.bu_name, r.region_name FROM dim_bu_region br
  JOIN dim_bu b ON b.bu_id = br.bu_id JOIN dim_region r ON r.region_id = br.region_id
),
keycounts AS (SELECT count(*) AS n FROM account_history GROUP BY region, bu, master_account_id, product)
SELECT 'null_key' AS "check", count(*) AS count FROM account_history
  WHERE region IS NULL OR bu IS NULL OR master_account_id IS NULL OR product IS NULL
UNION ALL SELECT 'null_cell', count(*) FROM raw WHERE v IS NULL
UNION ALL SELECT 'nan_cell', count(*) FROM raw WHERE isnan(v)
UNION ALL SELECT 'negative_cell', count(*) FROM raw WHERE v < 0
UNION ALL SELECT 'repeat_row', (SELECT count(*) FROM account_history) - (SELECT count(*) FROM (SELECT DISTINCT * FROM account_history))
UNION ALL SELECT 'repeated_key', coalesce(sum(n), 0) FROM keycounts WHERE n > 1
UNION ALL SELECT 'unmatched_product', count(*) FROM account_history h
  WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_name = h.product)
UNION ALL SELECT 'unmatched_bu_region', count(*) FROM account_history h
  WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.bu_name = h.bu AND p.region_name = h.region)
UNION ALL SELECT 'all_zero_series', count(*) FROM series WHERE all_zero
