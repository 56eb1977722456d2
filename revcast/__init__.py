"""revcast: revenue planning on Spark.

Forecast many monthly revenue series with Holt or Holt-Winters smoothing, share
each region and business unit's yearly goal out over the forecasts, score the
models on a holdout, and load the history and the posting feed that feed them.

Every job is a DataFrame-to-DataFrame function; nothing is collected to the
driver. See README.md for the map from jobs to modules.
"""

__all__ = ["catalog", "session"]
