-- uses: _backtest
SELECT region, master_account_id, product, method, rmse FROM rmse_long
