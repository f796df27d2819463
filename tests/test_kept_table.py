"""Tables kept up to date by numbered batches: replays, full rewrites and merges."""

from __future__ import annotations

import os
import uuid

import pytest

from eventflow.plans import detections, measurements
from eventflow.session import shared_root
from eventflow.sinks import kept
from eventflow.sinks.kept import KeptTable


@pytest.fixture()
def table(spark):
    return KeptTable(os.path.join(shared_root(spark), "kept-tests", uuid.uuid4().hex), "k string, a int, b string", ["k"])


def _rows(spark, *rows):
    return spark.createDataFrame(rows, "k string, a int, b string")


def _state(spark, table, before=None):
    return {r.k: (r.a, r.b) for r in table.rows(spark, before).collect()}


def _files(path: str) -> int:
    return sum(name.endswith(".parquet") and os.path.getsize(os.path.join(d, name)) > 0
               for d, _, names in os.walk(path) for name in names)


def test_replayed_batch_changes_nothing(spark, table):
    assert _state(spark, table) == {}
    table.start_with(_rows(spark, ("x", 1, "one"), ("y", 2, None)))
    table.start_with(_rows(spark, ("z", 9, "ignored")))
    for _ in range(2):
        # What a batch adds to is the table before it, also when it runs again.
        before = table.rows(spark, 0)
        table.put(before.filter("k = 'x'").withColumn("a", before.a + 1), 0)
        assert _state(spark, table) == {"x": (2, "one"), "y": (2, None)}
    table.put(_rows(spark, ("y", None, None)), 1)
    assert _state(spark, table) == {"x": (2, "one"), "y": (None, None)}
    assert _state(spark, table, before=1) == {"x": (2, "one"), "y": (2, None)}


def test_whole_table_is_written_again_after_many_batches(spark, table, monkeypatch):
    monkeypatch.setattr(kept, "FULL_EVERY", 3)
    for n in range(8):
        table.put(_rows(spark, ("x", n, None), (f"k{n}", n, "new")), n)
        table.put(_rows(spark, ("x", n, "again"), (f"k{n}", n, "new")), n)
    assert _state(spark, table) == {"x": (7, "again"), **{f"k{n}": (n, "new") for n in range(8)}}
    assert len(table._folders(spark, None)[1]) <= 3


def test_merge_writes_only_what_is_new(spark, table):
    table.merge(_rows(spark, ("x", 1, None), ("y", 2, "b")))
    table.merge(_rows(spark, ("x", 1, None), ("y", 3, "b")))
    assert _state(spark, table) == {"x": (1, None), "y": (3, "b")}
    start, batches = table._folders(spark, None)
    assert spark.read.parquet(f"{table.path}/from={start}/batch={batches[-1]}").count() == 1


@pytest.mark.parametrize("job", [detections.colour_counts_upsert, detections.detections_db_copy])
def test_second_run_leaves_the_target_as_it_is(spark, odd_root, table, job):
    first = sorted(job(spark, odd_root, table.path).collect(), key=repr)
    again = sorted(job(spark, odd_root, table.path).collect(), key=repr)
    assert first == again and first


def test_corrected_windows_equal_the_sums_of_all_messages(spark, odd_root, table):
    published = KeptTable(table.path, measurements.PUBLISHED, ["code", "window_start"])
    changed = measurements.late_window_corrections(spark, odd_root, table.path)
    columns = ["code", "window_start", "total", "n"]
    expected = sorted(measurements.tumbling_window_sum(spark, odd_root).select(columns).collect())
    assert sorted(published.rows(spark).select(columns).collect()) == expected
    assert 0 < changed.count() < len(expected)
    measurements.late_window_corrections(spark, odd_root, table.path)
    assert sorted(published.rows(spark).select(columns).collect()) == expected
