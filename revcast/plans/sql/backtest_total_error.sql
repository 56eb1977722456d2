-- uses: _backtest
SELECT method, sum(rmse) AS total_error, count(rmse) AS series FROM rmse_long GROUP BY method
