-- uses: _merged_series
, raw AS (
  SELECT region, bu, master_account_id, product, v
  FROM (SELECT region, bu, master_account_id, product, COLUMNS('^rev_[0-9]{4}_[0-9]{2}$') FROM account_history)
       UNPIVOT INCLUDE NULLS (v FOR label IN (COLUMNS('^rev_')))
),
cellstats AS (
  SELECT region, bu, master_account_id, product,
         count(*) FILTER (WHERE v < 0) AS negative_cells,
         count(*) FILTER (WHERE v IS NULL) AS null_cells,
         count(*) FILTER (WHERE isnan(v)) AS nan_cells,
         sum(CASE WHEN v IS NULL OR isnan(v) THEN 0.0 ELSE v END) AS total,
         count(*) / 24 AS source_rows
  FROM raw GROUP BY region, bu, master_account_id, product
),
active AS (
  SELECT region, bu, master_account_id, product,
         CAST(count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v) AND v <> 0) AS INTEGER) AS active_months,
         CAST(DATE '2016-01-01' + INTERVAL (min(t) FILTER (WHERE v IS NOT NULL AND NOT isnan(v) AND v <> 0) - 1) MONTH AS DATE) AS first_active
  FROM cells GROUP BY region, bu, master_account_id, product
)
SELECT a.region, a.bu, a.master_account_id, a.product, CAST(c.source_rows AS BIGINT) AS source_rows, a.active_months,
       c.negative_cells, c.null_cells, c.nan_cells, c.total, a.first_active
FROM active a JOIN cellstats c
  ON c.region IS NOT DISTINCT FROM a.region AND c.bu IS NOT DISTINCT FROM a.bu
 AND c.master_account_id IS NOT DISTINCT FROM a.master_account_id AND c.product IS NOT DISTINCT FROM a.product
