"""Live jobs on feeds that land in many small files, with stops, copies and late rows.

Each result is compared with one worked out in plain Python from all rows, so it
must not depend on where micro-batches end.  All feeds are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import uuid
from collections import Counter, defaultdict

import pytest

from eventflow.session import shared_root
from eventflow.sinks import kept
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming import cars, detections, footfall, ingest, joins, slices, trades, windows
from eventflow.streaming.core import StreamFolders, file_stream

BASE = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


@pytest.fixture()
def folder(spark):
    return os.path.join(shared_root(spark), "live-tests", uuid.uuid4().hex)


def in_files(spark, path: str, rows: list, schema: str, files: int) -> None:
    """Land ``rows`` in order as that many files, one after the other."""
    size = -(-len(rows) // files) or 1
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i:i + size], schema).coalesce(1).write.mode("append").parquet(path)


def with_a_stop(spark, folder: str, rows: list, table: str, job, files: int = 3, **kwargs):
    """Run ``job`` one file at a time on the first half of ``rows``, stop, and resume it on the rest."""
    half = len(rows) // 2
    run = {"base": f"{folder}/job", "max_files_per_trigger": 1, **kwargs}
    in_files(spark, f"{folder}/in", rows[:half], SCHEMAS[table], files)
    job(spark, f"{folder}/in", **run)
    in_files(spark, f"{folder}/in", rows[half:], SCHEMAS[table], files)
    return job(spark, f"{folder}/in", close=True, **run)


def readings(seed: int, n: int) -> list[tuple]:
    """Car readings in order of arrival: equal arrival times, late ones, copies, stops and missing speeds."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        arrival = i // 2
        behind = rng.choice([0, 0, 1, 2, 29, 30, 31, 90])
        rows.append((i, rng.choice([1, 1, 2]), at(arrival - behind), rng.choice([0.0, 5.0, 7.5, 9.0, None, float("nan")]),
                     at(arrival)))
    return [r for row in rows for r in [row] * rng.choice([1, 1, 1, 2])]


def accepted(rows: list[tuple]) -> dict[int, list[tuple]]:
    """The readings in time by car, in order of time: a reading is late 30 s behind any that arrived before."""
    rows = {r[0]: r for r in rows}.values()
    kept = defaultdict(list)
    for r in rows:
        seen = max((x[2] for x in rows if x[4] < r[4]), default=None)
        if seen is None or r[2] > seen - dt.timedelta(seconds=30):
            kept[r[1]].append(r)
    return {car: sorted(own, key=lambda r: (r[2], r[4], r[0])) for car, own in kept.items()}


@pytest.mark.parametrize("files", [1, 3])
def test_readings_come_back_in_event_time_order(spark, folder, files):
    rows = readings(1, 90)
    found = with_a_stop(spark, folder, rows, "car_readings", cars.car_event_sort_stream, files).collect()
    assert sorted((r.car_id, r.seq, r.reading_id) for r in found) \
        == sorted((car, i + 1, r[0]) for car, own in accepted(rows).items() for i, r in enumerate(own))


def test_segments_stay_open_across_batches(spark, folder):
    rows = readings(2, 160)
    expected = []
    for car, own in accepted(rows).items():
        run = []
        for r in own:
            if r[3] is None or r[3] != r[3]:
                continue
            if r[3] == 0 and run:
                expected.append((car, run[0][0], len(run), max(x[3] for x in run)))
            run = [] if r[3] == 0 else [*run, r]
    found = with_a_stop(spark, folder, rows, "car_readings", cars.driving_segments_stream, 2).collect()
    assert sorted((r.car_id, r.first_reading_id, r.n, r.max_speed) for r in found) == sorted(expected)


@pytest.mark.parametrize("ahead", ["trades", "updates"])
def test_trades_wait_for_versions_whichever_feed_is_ahead(spark, folder, ahead):
    sold = [(i, i % 3, at(s), "BUY") for i, s in enumerate([5, 6, 10, 10, 15, 25, 25, 40])]
    versions = [(0, at(10), "a"), (0, at(20), None), (1, at(1), "b"), (1, at(1), "c"), (1, at(1), None), (2, at(15), "d"),
                (0, at(25), "e"), (2, at(60), "f")]
    feeds = {"trades": (f"{folder}/trades", sold, SCHEMAS["trades"]),
             "updates": (f"{folder}/updates", sorted(versions, key=lambda v: v[1]), SCHEMAS["customer_updates"])}
    for close in (False, True):
        for name, (path, rows, schema) in feeds.items():
            first = len(rows) - 1 if name == ahead else 1
            in_files(spark, path, rows[first:] if close else rows[:first], schema, 2)
        found = trades.trade_enrichment_stream(spark, f"{folder}/trades", f"{folder}/updates", base=f"{folder}/job",
                                               close=close, max_files_per_trigger=1)

    def valid(customer, ts):
        own = [(v[1], v[2] is not None, v[2] or "") for v in versions if v[0] == customer and v[1] <= ts]
        return (max(own)[2] or None) if own else None

    assert sorted((r.trade_id, r.version_payload or "") for r in found.collect()) \
        == sorted((i, valid(c, ts) or "") for i, c, ts, _ in sold)


def test_colour_table_is_merged_batch_by_batch(spark, folder):
    rng = random.Random(3)
    rows = [(i, rng.choice([1, 2]), BASE_MS, rng.choice(["Red", "red ", "Blue", None]), None, at(i * 0.7)) for i in range(80)]
    rows += rows[-3:]
    colours = spark.createDataFrame([("id1", "Red", 500), ("id2", "Green", 7)], SCHEMAS["color_counts"])
    first = {}
    for r in rows:
        first.setdefault((r[1], int(r[5].timestamp()) // 3), r[3] or "没颜色")
    votes = Counter(first.values())
    found = with_a_stop(spark, folder, rows, "detection_feed", detections.colour_counts_stream, 2, colours=colours).collect()
    assert {r.color: r["count"] for r in found} == {"Green": 7, **votes}
    ids = {r.color: r.id for r in found}
    assert ids["Red"] == "id1" and ids["Green"] == "id2" and len(set(ids.values())) == len(found)


def test_imbalance_alerts_span_batches(spark, folder):
    rng = random.Random(4)
    rows = [(f"e{i:03}", BASE_MS + i * 300 - i % 2, rng.choice(["z", "z", None]), rng.choice(["1", "0", None]),
             rng.choice([40, 60, 90, 120])) for i in range(90)]
    rows = sorted(rows + rows[40:44], key=lambda r: r[1])
    busy = sorted({r for r in rows if r[2] and r[4] > 50}, key=lambda r: (r[1], r[0]))
    expected = []
    for i in range(len(busy)):
        for j in range(i + 4, len(busy)):
            run = busy[i:j + 1]
            gap = abs(sum(r[4] for r in run if r[3] == "1") - sum(r[4] for r in run if r[3] == "0"))
            if run[-1][1] - run[0][1] < 3000 and gap > 30:
                expected.append((run[0][0], run[-1][0], len(run), gap))
    # Ten files of under 3 seconds each: runs span micro-batches.
    found = with_a_stop(spark, folder, rows, "footfall", footfall.zone_imbalance_stream, 5).collect()
    assert sorted((r.first_id, r.last_id, r.n, r.gap) for r in found) == sorted(expected) and expected


def messages(times: list[tuple[float, float]], source: str = "a", code: str = "c") -> list[tuple]:
    """One message per (arrival, lateness) in seconds."""
    return [(i, source, code, BASE_MS + round((t - late) * 1000), i, at(t)) for i, (t, late) in enumerate(times)]


def test_late_messages_are_counted_over_many_batches(spark, folder, monkeypatch):
    monkeypatch.setattr(kept, "FULL_EVERY", 3)
    rows = messages([(i, [0, 2, 2.001, 4_000, 100_000][i % 5]) for i in range(102)])
    in_files(spark, f"{folder}/in", rows, SCHEMAS["measurements"], 8)
    sums, late = windows.tumbling_window_late(spark, f"{folder}/in", base=f"{folder}/job", close=True,
                                              max_files_per_trigger=1)
    counted = sum(r.late for r in late.collect())
    assert counted == sum(i % 5 > 1 for i in range(102)) and counted + sum(r.n for r in sums.collect()) == 102


def test_messages_a_day_late_correct_their_window(spark, folder):
    rows = messages([(0, 0), (1, 0), (90_000, 0), (90_001, 90_000)])
    found = with_a_stop(spark, folder, rows, "measurements", windows.window_sums, 1).collect()
    assert sorted(r.total for r in found) == [2, 4]


def test_rule_change_applies_to_windows_that_change_after_it(spark, folder):
    rows = [(i, "a", "c", BASE_MS + i * 3_000, total, at(i * 3)) for i, total in enumerate([4, 61, 8, 4, 61, 51])]
    in_files(spark, f"{folder}/in", rows[:4], SCHEMAS["measurements"], 1)
    windows.window_sums(spark, f"{folder}/in", base=f"{folder}/job", rule="even")
    in_files(spark, f"{folder}/in", rows[4:], SCHEMAS["measurements"], 1)
    found = windows.window_sums(spark, f"{folder}/in", base=f"{folder}/job", rule="above_50", close=True)
    # Two windows were over before the change: 4 passed as even, 61 did not.  The others are judged by the new rule.
    assert sorted(r.total for r in found.collect()) == [4, 51, 61]


def test_shared_counts_are_flushed_once_and_start_again(spark, folder):
    rows = messages([(0, 0), (299, 0), (300, 0), (720, 0)])
    rows = [(r[0], "ab"[i % 2], *r[2:]) for i, r in enumerate(rows)]
    found = with_a_stop(spark, folder, rows + rows[-1:], "measurements", joins.shared_count_flush_stream, 2).collect()
    flushed = sorted((int((r.flush_ts.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()), r["count"]) for r in found)
    assert flushed == [(300, 2), (600, 1), (1020, 1)]


def test_unmatched_messages_are_written_when_their_window_closes(spark, folder):
    a = messages([(0.5, 0), (4, 0), (7, 0), (8.2, 5.3)])
    b = [(10 + i, "b", "c", *r[3:]) for i, r in enumerate(messages([(2, 0), (2.9, 0), (9, 5)]))]
    rows = sorted(a + b + a[:1], key=lambda r: r[5])
    found = with_a_stop(spark, folder, rows, "measurements", joins.window_outer_left_stream, 3).collect()
    # Message 3 and b's last come 2 s or more after their window; 1 and 2 have no partner in time.
    assert sorted((r.a_msg_id, r.b_msg_id or -1) for r in found) == [(0, 10), (0, 11), (1, -1), (2, -1)]


def test_changelog_emits_every_change(spark, folder):
    rows = messages([(1, 0), (2, 0), (2, 0), (3, 0)])
    found = with_a_stop(spark, folder, rows, "measurements", joins.retract_changelog_stream, 2).collect()
    assert sorted((r.seq, r.is_add, r.total) for r in found) == [
        (1, True, 0), (2, False, 0), (2, True, 1), (3, False, 1), (3, True, 3), (4, False, 3), (4, True, 6)]


def test_batch_that_failed_half_way_is_replayed(spark, folder):
    """A step that fails after its output is written runs again and writes it once."""
    schema, where = "id long, ms long", StreamFolders(f"{folder}/job")
    in_files(spark, f"{folder}/in", [(i, i) for i in range(2_000, 2_010)] + [(99, 90_000)], schema, 1)
    tries = []

    def run(fail: bool):
        def step(rows, span):
            tries.append(span.number)
            if fail:
                rows.select("id").write.mode("overwrite").parquet(f"{where.output}/batch={span.number}")
                raise RuntimeError("made to fail")
            return rows.select("id"), None

        feed = slices.Feed(slices.F.col("ms") * 1_000, ["id"])
        slices.run_slices(file_stream(spark, f"{folder}/in", schema), where, feed, step, close=not fail)

    with pytest.raises(Exception, match="made to fail"):
        run(True)
    run(False)
    assert sorted(r.id for r in slices.written_rows(spark, where, "id long").collect()) == [99, *range(2_000, 2_010)]
    assert tries == [0, 0, 1]


def test_archived_rides_keep_every_value(spark, folder):
    os.makedirs(f"{folder}/in")
    good = "1,START,2025-06-02 00:00:00.000001,-73.98,40.1,1.0E-4,NaN,,7,8,2025-06-02 00:00:01"
    bad = ["", "ride_id,is_start", good + ",", good.replace("START", "start"), good.replace(",,", ",70000,"),
           good.replace("2025-06-02 00:00:01", "2025-13-02 00:00:01"), good.replace("1,START", "1.5,START")]
    spark.createDataFrame([(x,) for x in [good, good, *bad]], "value string").coalesce(1) \
        .write.mode("append").option("compression", "gzip").text(f"{folder}/in")
    for _ in range(2):
        events, quarantine = ingest.ride_archive_ingest(spark, f"{folder}/in", base=f"{folder}/job")
    rows = events.collect()
    assert len(rows) == 2 and rows[0][:2] == (1, True) and rows[0].passenger_cnt is None
    assert rows[0].event_ts.microsecond == 1 and rows[0].end_lon == pytest.approx(1e-4)
    assert sorted(r.value for r in quarantine.collect()) == sorted(bad)
