"""panelcast: hourly demand forecasting over many time series on Spark.

From a table of timestamped, keyed events it builds a gap-free hourly panel,
derives calendar, cyclical, lag and trailing-mean features that see only the
past, backtests a global boosted-tree model against a seasonal-naive baseline
on a time holdout, and reports errors, importances and per-series views, all
as Spark DataFrames.
"""

__version__ = "0.3.0"
