"""Jobs without a fixed statement, checked against brute force, round trips or their parts."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from panelcast.operators.boosted import BoostedTreeSettings
from panelcast.plans import common, evaluate
from panelcast.plans.common import TRIPS_JOB
from tests.conftest import duck_for

SMALL = TRIPS_JOB.with_(model=BoostedTreeSettings(trees=3, max_depth=3, learning_rate=0.2))


@pytest.fixture(scope="module")
def folder(root):
    return os.path.join(root, "sf0.001")


def test_approx_quantiles_are_within_one_percent_of_rank(spark, folder):
    got = {r.series_id: (r.p50_demand, r.p90_demand) for r in evaluate.approx_zone_demand_quantiles(spark, folder).collect()}
    panel = {}
    for r in common.panel(spark, folder).collect():
        panel.setdefault(r.series_id, []).append(r.demand)
    assert set(got) == set(panel)
    for k, values in panel.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.9), got[k]):
            exact_rank = next(i for i, x in enumerate(values) if (i + 1) >= q * n)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= math.ceil(0.01 * n)


def test_approx_distinct_trips_within_two_percent(spark, folder):
    got = evaluate.approx_distinct_trips_by_day(spark, folder).collect()
    con = duck_for(folder)
    exact = dict(
        con.execute(
            """SELECT pickup_ts::DATE, count(DISTINCT trip_id) FROM trips
               WHERE pickup_ts >= TIMESTAMP '2025-01-01' AND pickup_ts < TIMESTAMP '2025-02-01'
                 AND pickup_zone BETWEEN 1 AND 263 GROUP BY 1"""
        ).fetchall()
    )
    assert {r.bucket_date for r in got} == set(exact)
    for r in got:
        assert abs(r.approx_distinct_trips - exact[r.bucket_date]) <= 0.02 * exact[r.bucket_date]
        assert r.approx_distinct_trips <= 1.02 * r.valid_rows
