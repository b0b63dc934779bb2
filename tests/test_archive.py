"""Archive rules and rank ties on hand-made rows, with the expected rows written out."""

from __future__ import annotations

import datetime as dt
import math
from panelcast.operators.evaluation import worst_series

HOUR = dt.datetime(2025, 1, 25, 6)
EARLY, LATE = dt.datetime(2025, 1, 23), dt.datetime(2025, 1, 24)
SCHEMA = "forecast_id long, run_id long, model string, zone_id long, bucket_ts timestamp_ntz, prediction double, issued_ts timestamp_ntz"
BASE, TREES = "weekly_baseline", "boosted_trees"


def forecasts(spark, rows):
    return spark.createDataFrame([(i, 1, model, zone, HOUR, value, issued) for i, model, zone, value, issued in rows], SCHEMA)


def test_errors_equal_to_nine_decimals_rank_by_key(spark):
    rows = [(1, 30, 0.5 + 1e-12), (1, 20, 0.5), (1, 10, 0.5 - 1e-12), (1, 40, 0.6), (2, 50, None), (2, 60, 0.1)]
    errors = spark.createDataFrame(rows, "run_id long, series_id long, mean_absolute_error double")
    found = worst_series(errors, 3, group=["run_id"]).orderBy("run_id", "rank").collect()
    assert [(r.run_id, r["rank"], r.series_id) for r in found] == [(1, 1, 40), (1, 2, 10), (1, 3, 20), (2, 1, 60), (2, 2, 50)]
    alone = worst_series(errors.where("run_id = 1"), 2).orderBy("rank").collect()
    assert [r.series_id for r in alone] == [40, 10]
