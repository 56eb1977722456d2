-- uses: _merged_series
SELECT region, bu, master_account_id, product FROM series WHERE all_zero
