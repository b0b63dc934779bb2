"""Randomized checks: panel and features against a plain-Python computation.

The event tables are random and made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from panelcast.operators.features import add_features
from panelcast.operators.panel import build_panel
from panelcast.operators.validation import EventRules

EVENTS = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("key", T.LongType())])
START = dt.datetime(2025, 1, 1)
HOURS = 200
RULES = EventRules("ts", "key", "2025-01-01 00:00:00", "2025-01-09 08:00:00", key_range=(1, 5))

event = st.tuples(
    st.one_of(st.none(), st.integers(min_value=-3600 * 5, max_value=3600 * (HOURS + 5))),
    st.one_of(st.none(), st.integers(min_value=0, max_value=6)),
)


def expected_panel(rows):
    counts = {}
    for secs, key in rows:
        if secs is None or key is None or not (0 <= secs < HOURS * 3600) or not (1 <= key <= 5):
            continue
        counts[(key, secs // 3600)] = counts.get((key, secs // 3600), 0) + 1
    keys = sorted({k for k, _ in counts})
    return {k: [counts.get((k, h), 0) for h in range(HOURS)] for k in keys}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=60))
def test_panel_and_features_match_plain_python(spark, rows):
    df = spark.createDataFrame(
        [(None if s is None else START + dt.timedelta(seconds=s), k) for s, k in rows], EVENTS
    )
    got = add_features(build_panel(df, RULES)).collect()
    want = expected_panel(rows)
    assert len(got) == HOURS * len(want)
    for r in got:
        series = want[r.series_id]
        i = int((r.bucket_ts - START).total_seconds() // 3600)
        assert r.demand == series[i]
        for n in (1, 24, 168):
            assert getattr(r, f"lag_{n}") == (series[i - n] if i >= n else None)
        for n in (24, 168):
            mean = getattr(r, f"rolling_mean_{n}")
            if i < n:
                assert mean is None
            else:
                assert abs(mean - sum(series[i - n : i]) / n) < 1e-12
