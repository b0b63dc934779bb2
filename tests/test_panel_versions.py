"""Gathered versions give the same table and keep the number of folders that are read small."""

from __future__ import annotations

import datetime as dt
import tempfile

from panelcast.sources.panel_store import gather_versions, newest, read_versions, write_version

SCHEMA = "series_id bigint, total bigint, bucket_date date"
DAY = dt.date(2025, 1, 1)


def table(spark, path, before=None):
    rows = newest(read_versions(spark, path, SCHEMA, before), ["series_id", "bucket_date"])
    return {r.series_id: r.total for r in rows.collect()}


def test_reads_start_from_the_latest_gathered_version(spark):
    path = tempfile.mkdtemp(prefix="versions-test-") + "/totals"
    expected = {}
    for version in range(8):
        changed = {version: version, 0: 100 + version}
        gather_versions(spark, path, SCHEMA, ["series_id", "bucket_date"], version, every=3)
        write_version(spark.createDataFrame([(k, v, DAY) for k, v in changed.items()], SCHEMA), path, version)
        expected |= changed
        assert table(spark, path) == expected
    files = read_versions(spark, path, SCHEMA).inputFiles()
    assert not any(f"/version={v}/" in f for f in files for v in range(6)) and any("/_gathered/below=6/" in f for f in files)
    assert table(spark, path, before=4) == {0: 103, 1: 1, 2: 2, 3: 3}

    # A version that is written again after a stop still counts, also the first one after a gathering.
    write_version(spark.createDataFrame([(9, 9, DAY)], SCHEMA), path, 6)
    assert table(spark, path) == {0: 107, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 7: 7, 9: 9}
