-- uses: _merged_series _holt_fit
PIVOT (SELECT region, bu, master_account_id, product, 'rev_2018_' || lpad(CAST(h AS VARCHAR), 2, '0') AS label, f FROM clamped)
ON label USING first(f) GROUP BY region, bu, master_account_id, product
