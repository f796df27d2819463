"""Streaming jobs on small inputs that the tests land file by file.

Each test lands rows in several files (one micro-batch each), stops the job
part-way, lands more and resumes it from its checkpoint, then closes the input.
Inputs include copies, late rows, nulls and rows out of order.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from eventflow.session import shared_root
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming import ingest, joins, stateful, windows


BASE = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


@pytest.fixture()
def folder(spark):
    return os.path.join(shared_root(spark), "stream-tests", uuid.uuid4().hex)


def land(spark, path: str, rows: list, schema: str) -> None:
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def measurement(msg_id, code, second, data, delay_s=0.5, source="a"):
    create = BASE_MS + int(second * 1000)
    return (msg_id, source, code, create, data, at(second + delay_s))


# --- window sums ----------------------------------------------------------------

def test_even_sums_survive_a_restart(spark, folder):
    src, base = f"{folder}/src", f"{folder}/job"
    rows = [measurement(i, "c1", i, i) for i in range(100)]
    land(spark, src, rows[:40], SCHEMAS["measurements"])
    land(spark, src, rows[40:60] + rows[45:50], SCHEMAS["measurements"])  # copies
    windows.window_sums(spark, src, base=base, close=False, max_files_per_trigger=1)
    land(spark, src, rows[60:] + [measurement(500, None, 3, 7)], SCHEMAS["measurements"])
    out = windows.window_sums(spark, src, base=base, close=True, max_files_per_trigger=1)
    got = sorted((r.window_start, r.total) for r in out.collect())
    # Windows of 3 s: sums 3, 12, 21, ... ; the even ones, plus the last short window.
    expected = []
    for start in range(0, 100, 3):
        total = sum(i for i in range(start, min(start + 3, 100)))
        if total % 2 == 0:
            expected.append((at(start).replace(tzinfo=None), total))
    assert len(expected) == 16
    assert [(w.replace(tzinfo=None), t) for w, t in got] == expected


def test_window_sums_drop_windows_of_only_nulls(spark, folder):
    src = f"{folder}/src"
    land(spark, src, [measurement(1, "c", 0, None), measurement(2, "c", 4, 2)],
         SCHEMAS["measurements"])
    out = windows.window_sums(spark, src, base=f"{folder}/job", close=True)
    assert [(r.code, r.total) for r in out.collect()] == [("c", 2)]


def test_late_rows_are_dropped_and_counted(spark, folder):
    src = f"{folder}/src"
    rows = [measurement(1, "c", 0, 1), measurement(2, "c", 1, 2),
            measurement(3, "c", 2, 100, delay_s=5),  # arrives 5 s late
            measurement(4, " c", 2, 4), measurement(4, " c", 2, 4)]
    land(spark, src, rows, SCHEMAS["measurements"])
    out, late = windows.tumbling_window_late(spark, src, base=f"{folder}/job", close=True)
    assert sorted((r.code, r.total, r.n) for r in out.collect()) == [(" c", 4, 1), ("c", 3, 2)]
    assert [r.late for r in late.collect()] == [1]


def test_edit_volume_stream_counts_copies_once(spark, folder):
    src = f"{folder}/src"
    schema = SCHEMAS["edits"]
    land(spark, src, [(1, at(0), "ann", "T", 10, False, None), (2, at(1), "ann", "T", -3, True, "x")],
         schema)
    land(spark, src, [(2, at(1), "ann", "T", -3, True, "x"), (3, at(6), "Ann", "U", 0, False, "")],
         schema)
    out = windows.edit_volume_stream(spark, src, base=f"{folder}/job", close=True,
                                     max_files_per_trigger=1)
    assert sorted((r.user, r.bytes, r.n) for r in out.collect()) == [("Ann", 0, 1), ("ann", 7, 2)]


# --- event-time order -------------------------------------------------------------

def test_running_sums_follow_event_time_across_batches(spark, folder):
    src, base = f"{folder}/src", f"{folder}/job"
    schema = SCHEMAS["measurements"]
    # Arrival order differs from event-time order; message 5 is a copy.
    land(spark, src, [measurement(1, "k", 2, 10), measurement(2, "k", 1, None)], schema)
    stateful.running_sum_stream(spark, src, base=base, close=False, max_files_per_trigger=1)
    land(spark, src, [measurement(3, "k", 1.5, 5, delay_s=4), measurement(4, "k", 0.5, 7, delay_s=30),
                      measurement(5, "k", 3, 1), measurement(5, "k", 3, 1)], schema)
    out = stateful.running_sum_stream(spark, src, base=base, close=True, max_files_per_trigger=1)
    got = [(r.seq, r.msg_id, r.running_count, r.running_total)
           for r in out.orderBy("seq").collect()]
    # Message 4 arrives 30 s after its event time and is dropped.
    assert got == [(1, 2, 1, 0), (2, 3, 2, 5), (3, 1, 3, 15), (4, 5, 4, 16)]


def test_running_sums_take_a_delivery_past_the_stream_state(spark, folder):
    src, base = f"{folder}/src", f"{folder}/job"
    land(spark, src, [measurement(i, "k", i / 2, i) for i in range(200)], SCHEMAS["measurements"])
    stateful.running_sum_stream(spark, src, base=base)
    land(spark, src, [measurement(i, "k", i / 2, None) for i in range(200, 210)], SCHEMAS["measurements"])
    out = stateful.running_sum_stream(spark, src, base=base, close=True)
    assert sorted((r.seq, r.msg_id, r.running_total) for r in out.collect()) == [
        (i + 1, i, sum(range(min(i, 199) + 1))) for i in range(210)]
    assert not os.path.exists(f"{base}/checkpoint/state")


def test_rack_alerts_carry_readings_between_runs(spark, folder):
    src, base = f"{folder}/src", f"{folder}/job"
    schema = SCHEMAS["rack_events"]
    temps = [22.3, 22.4, 27.0, 27.7, 28.7, 29.0]
    rows = [(7, "m1", "temperature", t, None, at(i)) for i, t in enumerate(temps)]
    rows.append((7, "m1", "power", None, 230.0, at(30)))
    land(spark, src, rows[:3], schema)
    stateful.rack_alerts_stream(spark, src, base=base, close=False, max_files_per_trigger=1)
    land(spark, src, rows[3:], schema)
    warnings, alerts = stateful.rack_alerts_stream(spark, src, base=base, close=True,
                                                   max_files_per_trigger=1)
    assert sorted(r.temperature for r in warnings.collect()) == pytest.approx([27.35, 28.2, 28.85])
    got = sorted((round(r.first_temperature, 6), round(r.second_temperature, 6))
                 for r in alerts.collect())
    assert got == [(27.35, 28.2), (28.2, 28.85)]


# --- timers ---------------------------------------------------------------------------

def test_long_rides_decided_once_across_restarts(spark, folder):
    src, base = f"{folder}/src", f"{folder}/job"
    schema = SCHEMAS["ride_events"]

    def ride(ride_id, is_start, second, arrive=None):
        return (ride_id, is_start, at(second), -73.9, 40.7, -73.9, 40.7, 1, 100 + ride_id,
                200 + ride_id, at(arrive if arrive is not None else second))

    hour = 3600
    land(spark, src, [ride(1, True, 0), ride(2, True, 0), ride(3, False, 10),
                      ride(4, True, 5), ride(4, True, 5), ride(6, False, 50)], schema)
    stateful.long_rides_stream(spark, src, base=base, close=False, max_files_per_trigger=1)
    land(spark, src, [ride(2, False, 2 * hour), ride(3, True, 20), ride(5, True, 3 * hour),
                      ride(5, False, 5 * hour + 1, arrive=5 * hour + 2)], schema)
    out = stateful.long_rides_stream(spark, src, base=base, close=True, max_files_per_trigger=1)
    # 1: no END; 2: END exactly 2 h later; 3: END came first; 4: repeated START;
    # 5: END 2 h 1 s later; 6: END only.
    assert sorted((r.ride_id, r.taxi_id) for r in out.collect()) == [(1, 101), (4, 104), (5, 105)]


# --- ingest ---------------------------------------------------------------------------

def test_ride_log_ingest_writes_each_row_once(spark, folder):
    src, base = f"{folder}/src", f"{folder}/job"
    schema = SCHEMAS["ride_events"]
    good = (1, True, at(0), 0.0, 0.0, -73.9, 40.7, None, 5, 6, at(1))
    land(spark, src, [good, good], schema)
    ingest.ride_log_ingest(spark, src, base=base)
    land(spark, src, [(None, False, at(3), 0.0, 0.0, 0.0, 0.0, 1, 5, 6, at(4))], schema)
    events, quarantine = ingest.ride_log_ingest(spark, src, base=base)
    events2, _ = ingest.ride_log_ingest(spark, src, base=base)
    assert events.count() == 2 and events2.count() == 2
    assert quarantine.count() == 1


def test_topic_ingest_quarantines_bad_messages_and_lands_copies_once(spark, folder):
    topic, base = f"{folder}/topic", f"{folder}/job"
    good = ('{"msg_id":1,"source":"a","code":" 0001","create_time":5,"data":null,'
            '"arrival_ts":"2025-06-02T00:00:01.000Z"}')
    # Made-up broken messages: not JSON, and a message without its id.
    bad = ['{"msg_id": oops', '{"source":"a","create_time":5,"arrival_ts":"2025-06-02T00:00:01.000Z"}']
    spark.createDataFrame([(good,), (good,), *[(b,) for b in bad]], "value string") \
         .coalesce(1).write.mode("append").text(topic)
    table, quarantine = ingest.topic_ingest(spark, ingest.message_files(spark, topic), base=base)
    rows = table.collect()
    assert [(r.msg_id, r.code, r.data) for r in rows] == [(1, " 0001", None)]
    assert quarantine.count() == 2


def test_a_closed_job_refuses_more_input(spark, folder):
    src, base = f"{folder}/in", f"{folder}/job"
    land(spark, src, [measurement(1, "c", 0, 2)], SCHEMAS["measurements"])
    windows.window_sums(spark, src, base=base)
    assert windows.window_sums(spark, src, base=base, close=True).count() == 1
    land(spark, src, [measurement(2, "c", 100, 4)], SCHEMAS["measurements"])
    with pytest.raises(RuntimeError, match="closed"):
        windows.window_sums(spark, src, base=base)


def test_topic_messages_land_in_any_order_or_are_quarantined(spark, folder):
    # Message 2 arrives days behind the newest one; message 4 has a field of the wrong type.
    topic, base = f"{folder}/topic", f"{folder}/job"
    text = ('{"msg_id":%d,"source":"a","code":"c","create_time":1,"data":%s,"arrival_ts":"2025-06-%02dT00:00:00Z"}')
    for batch in ([text % (1, 5, 3)], [text % (2, 5, 1), text % (1, 5, 3)], [text % (3, "null", 3), text % (4, '"oops"', 3)]):
        spark.createDataFrame([(m,) for m in batch], "value string").coalesce(1).write.mode("append").text(topic)
        table, quarantine = ingest.topic_ingest(spark, ingest.message_files(spark, topic), base=base)
    assert sorted(r.msg_id for r in table.collect()) == [1, 2, 3]
    assert [r.value for r in quarantine.collect()] == [text % (4, '"oops"', 3)]


def test_ride_files_with_wrong_types_are_quarantined(spark, folder):
    src, base = f"{folder}/in", f"{folder}/job"
    ride = (1, True, at(0), -73.9, 40.7, -73.9, 40.7, 1, 7, 8, at(1))
    land(spark, src, [ride], SCHEMAS["ride_events"])
    land(spark, src, [(*ride[:8], "taxi", *ride[9:]), (2, *ride[1:8], "9", *ride[9:])],
         SCHEMAS["ride_events"].replace("taxi_id bigint", "taxi_id string"))
    events, quarantine = ingest.ride_log_ingest(spark, src, base=base)
    assert sorted((r.ride_id, r.taxi_id) for r in events.collect()) == [(1, 7), (2, 9)]
    assert ['"taxi_id":"taxi"' in r.stored_row for r in quarantine.collect()] == [True]


# --- joins of two feeds ------------------------------------------------------------

def test_feeds_join_across_a_restart(spark, folder):
    src, base = f"{folder}/src", f"{folder}/job"
    first = [measurement(1, "c", 1, 10), measurement(2, "c", 9, None), measurement(3, "d", 9, 5),
             measurement(4, None, 1, 1)]
    land(spark, src, first, SCHEMAS["measurements"])
    assert joins.window_join_stream(spark, src, base=base).count() == 0
    land(spark, src, [measurement(1, "c", 1, 10),                             # a copy, after the restart
                      measurement(11, "c", 9.9, 7, source="b"),
                      measurement(12, "c", 10, 8, source="b"),                # the next window
                      measurement(13, "c", 8, 9, delay_s=3.999, source="b"),  # just in time
                      measurement(14, "c", 8, 9, delay_s=4, source="b"),      # late
                      measurement(15, "C", 8, 9, source="b")], SCHEMAS["measurements"])
    got = joins.window_join_stream(spark, src, base=base, close=True).collect()
    assert sorted((r.a_msg_id, r.b_msg_id) for r in got) == [(1, 11), (1, 13), (2, 11), (2, 13)]
    assert {r.window_start.replace(tzinfo=None) for r in got} == {BASE.replace(tzinfo=None)}


def test_feeds_pair_by_arrival_interval(spark, folder):
    src, base = f"{folder}/src", f"{folder}/job"
    feed_b = [measurement(i, "c", second, 0, delay_s=0, source="b")
              for i, second in enumerate([7.999, 8, 12.999, 13], start=1)]
    land(spark, src, feed_b[:2], SCHEMAS["measurements"])
    joins.interval_join_stream(spark, src, base=base)
    land(spark, src, feed_b[2:] + [measurement(9, "c", 10, 0, delay_s=0)], SCHEMAS["measurements"])
    got = joins.interval_join_stream(spark, src, base=base, close=True).collect()
    assert sorted((r.a_msg_id, r.b_msg_id) for r in got) == [(9, 2), (9, 3)]
