-- uses: _merged_series _hw_grid
SELECT region, bu, master_account_id, product, w.a AS alpha, w.beta AS beta, w.g AS gamma, w.sse AS sse,
       CASE WHEN valid THEN list_transform(range(1, 13), lambda k: w.l + k * w.b + w.s[((k - 1) % 12) + 1]) END AS forecast
FROM hw_best
