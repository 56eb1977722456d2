-- uses: _merged_series
SELECT region, bu, master_account_id, product, list(v ORDER BY t) AS y
FROM cells GROUP BY ALL
ORDER BY region NULLS FIRST, bu NULLS FIRST, master_account_id NULLS FIRST, product NULLS FIRST
LIMIT 1
