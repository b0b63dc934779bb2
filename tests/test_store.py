"""Published tables: only committed versions are visible, reruns leave one copy."""

from __future__ import annotations

import os
import os
import tempfile

from panelcast.sources import store


def test_publish_and_read_latest(spark):
    path = tempfile.mkdtemp(prefix="store-test-") + "/t"
    assert store.read_latest(spark, path) is None
    store.publish(spark.range(3), path)
    store.publish(spark.range(5), path)
    assert store.read_latest(spark, path).count() == 5
    assert store.read_latest(spark, path, before=1).count() == 3


def test_aborted_write_stays_invisible_and_rerun_leaves_one_copy(spark):
    path = tempfile.mkdtemp(prefix="store-test-") + "/t"
    store.publish(spark.range(10), path)
    # A run that stopped after writing data but before committing it.
    spark.range(4).write.parquet(f"{path}/_data/v000000000001-stopped")
    assert store.read_latest(spark, path).count() == 10
    store.publish(spark.range(7), path)
    latest = store.read_latest(spark, path)
    assert sorted(r.id for r in latest.collect()) == list(range(7))


def test_replayed_version_is_replaced_not_added(spark):
    path = tempfile.mkdtemp(prefix="store-test-") + "/t"
    store.publish(spark.range(2), path, version=1)
    store.publish(spark.range(6), path, version=1)
    assert store.read_latest(spark, path).count() == 6
    assert store.latest_commit(spark, path)["version"] == 1


def test_tags_select_a_run(spark):
    path = tempfile.mkdtemp(prefix="store-test-") + "/t"
    store.publish(spark.range(2), path, tag="a")
    store.publish(spark.range(3), path, tag="b")
    assert store.read_latest(spark, path, tag="a").count() == 2
    assert store.latest_commit(spark, path, tag="c") is None
    assert os.path.isdir(f"{path}/_log")


def test_content_signature_changes_when_files_are_added(spark):
    path = tempfile.mkdtemp(prefix="store-test-") + "/table"
    spark.range(5).write.parquet(path)
    before = store.content_signature(spark, path)
    spark.range(5).write.mode("append").parquet(path)
    after = store.content_signature(spark, path)
    assert after["files"] > before["files"] and after["bytes"] > before["bytes"]


def test_content_signature_changes_when_a_file_is_replaced_by_one_of_equal_size(spark):
    folder = tempfile.mkdtemp(prefix="store-test-")
    for name in ("a", "b"):
        with open(f"{folder}/{name}", "w") as f:
            f.write("12345")
    before = store.content_signature(spark, folder)
    assert store.content_signature(spark, folder) == before
    with open(f"{folder}/a", "w") as f:
        f.write("54321")
    os.utime(f"{folder}/a", (1_700_000_000, 1_700_000_000))
    after = store.content_signature(spark, folder)
    assert (after["files"], after["bytes"]) == (before["files"], before["bytes"]) and after != before


def test_panel_build_keeps_its_row_counts_in_the_commit_record(spark, root):
    import json

    from panelcast.plans.prepare import build_and_store_panel

    out = tempfile.mkdtemp(prefix="store-test-") + "/panel"
    build = build_and_store_panel(spark, os.path.join(root, "sf0.001"), out)
    note = json.loads(store.latest_commit(spark, out)["note"])
    assert note == {"raw_rows": build.raw_rows, "valid_rows": build.valid_rows, "panel_rows": build.panel_rows}
    assert build.panel_rows == build.panel.count()
