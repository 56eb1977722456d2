-- uses: _merged_series _holt_fit
SELECT y.region, y.bu, y.master_account_id, y.product,
       CASE WHEN g.total = 0 THEN 0.0 ELSE y.s / g.total END AS share
FROM year_totals y JOIN group_totals g ON g.region IS NOT DISTINCT FROM y.region AND g.bu IS NOT DISTINCT FROM y.bu
