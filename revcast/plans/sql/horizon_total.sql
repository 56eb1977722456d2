-- uses: _merged_series _holt_fit
SELECT region, bu, master_account_id, product, s AS year_total FROM year_totals
