-- uses: _merged_series _holt_fit
SELECT region, bu, master_account_id, product, goal FROM goal
