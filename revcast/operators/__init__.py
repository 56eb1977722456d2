"""DataFrame operators: series assembly, models, allocation, backtest, diagnostics,
dimension lookups, the posting feed and data-quality checks."""
