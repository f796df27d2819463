"""Jobs on small tables built here, including the edge cases each job must get right."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pandas as pd
import pytest

from eventflow.plans import (cars, detections, documents, enrichment, footfall, measurements, racks, rides,
                             sensor_patterns, trades)
from eventflow.sources.car_log import VALID_LINE
from tests.helpers import table_root

UTC = dt.timezone.utc
T0 = 1_748_822_400_000  # 2025-06-02 00:00 UTC in epoch ms
ARRIVED = dt.datetime(2025, 6, 2, tzinfo=UTC)


def _m(msg_id, code, ms, data, source="a"):
    return (msg_id, source, code, ms, data, ARRIVED)


def test_tumbling_window_edges(spark):
    root = table_root(spark, {"measurements": [_m(1, "c", 0, 1), _m(2, "c", 2_999, 2),
                                               _m(3, "c", 3_000, 4), _m(3, "c", 3_000, 4)]})
    got = sorted((r.total, r.n) for r in measurements.tumbling_window_sum(spark, root).collect())
    assert got == [(3, 2), (4, 1)]


def test_count_window_values_one_to_seven(spark):
    rows = [_m(i, "c", T0 + i * 1000, i) for i in range(1, 8)]
    got = measurements.count_window(spark, table_root(spark, {"measurements": rows}))
    assert sorted((r.seq, r.total, r.n) for r in got.collect()) == [(2, 3, 2), (4, 9, 3), (6, 15, 3)]


def test_running_max_keeps_first_source(spark):
    rows = [_m(1, "c", T0, 10, "a"), _m(2, "c", T0 + 1, 20, "b")]
    got = measurements.running_max(spark, table_root(spark, {"measurements": rows}))
    assert [(r.running_max, r.first_source) for r in got.orderBy("seq").collect()] == [
        (10, "a"), (20, "a")]


def test_retract_changelog_five_then_seven(spark):
    rows = [_m(1, "c", T0, 5), _m(2, "c", T0 + 1, 7)]
    got = measurements.retract_changelog(spark, table_root(spark, {"measurements": rows}))
    assert sorted((r.seq, r.is_add, r.total) for r in got.collect()) == [
        (1, True, 5), (2, False, 5), (2, True, 12)]


def test_running_reduce_sums_after_first(spark):
    rows = [_m(i, "k", T0 + i, v) for i, v in enumerate([23, 73, 53])]
    got = measurements.running_reduce(spark, table_root(spark, {"measurements": rows}))
    assert [(r.label, r.value) for r in got.orderBy("seq").collect()] == [
        ("a", 23), ("reduced", 96), ("reduced", 149)]


def test_side_output_threshold(spark):
    rows = [_m(1, "c", T0, 1000), _m(2, "c", T0, 1001)]
    got = measurements.side_output(spark, table_root(spark, {"measurements": rows}))
    assert sorted((r.output, r.value) for r in got.collect()) == [
        ("main", "1000"), ("main", "1001"), ("side", "sideout-1001")]


def test_session_window_exact_gap(spark):
    rows = [_m(1, "c", T0, 1), _m(2, "c", T0 + 8_000, 1), _m(3, "c", T0 + 17_000, 1)]
    got = measurements.session_window_count(spark, table_root(spark, {"measurements": rows}))
    spans = sorted((int(r.session_start.timestamp() * 1000) - T0,
                    int(r.session_end.timestamp() * 1000) - T0, r.n) for r in got.collect())
    assert spans == [(0, 16_000, 2), (17_000, 25_000, 1)]


def test_pattern_until_example(spark):
    rows = [_m(i, "c", T0 + i * 100, v) for i, v in enumerate([10, 20, 60, 30])]
    got = sensor_patterns.pattern_until(spark, table_root(spark, {"measurements": rows}))
    assert sorted((r.first_msg_id, r.last_msg_id, r.n) for r in got.collect()) == [
        (0, 0, 1), (0, 1, 2), (1, 1, 1), (3, 3, 1)]


def _reading(rack, kind, value, second):
    when = dt.datetime.fromtimestamp(T0 / 1000 + second, UTC)
    return (rack, f"node-{rack}", kind, value if kind == "temperature" else None,
            value if kind == "power" else None, when)


def test_rack_warnings_need_adjacent_hot_readings_under_ten_seconds_apart(spark):
    hot = [(1, "temperature", 26.0, 0), (1, "temperature", 28.0, 9.999),  # just in time
           (1, "temperature", 30.0, 19.999),  # exactly ten seconds later
           (2, "temperature", 30.0, 0), (2, "power", 95.0, 1), (2, "temperature", 30.0, 2),  # power between
           (3, "temperature", 30.0, 0), (3, "temperature", None, 1), (3, "temperature", 30.0, 2),
           (4, "temperature", 30.0, 0), (5, "temperature", 30.0, 1), (5, "temperature", 25.9, 2)]
    root = table_root(spark, {"rack_events": [_reading(*r) for r in hot]})
    warnings = racks.rack_temperature_warnings(spark, root).collect()
    assert [(r.rack_id, r.temperature) for r in warnings] == [(1, 27.0)]


def test_rack_alerts_need_a_rising_mean(spark):
    rows = [_reading(1, "temperature", t, i) for i, t in enumerate([27.0, 29.0, 31.0, 27.0])]
    alerts = racks.rack_temperature_alerts(spark, table_root(spark, {"rack_events": rows})).collect()
    assert [(r.first_temperature, r.second_temperature) for r in alerts] == [(28.0, 30.0)]


def test_zone_imbalance_runs_of_five_or_more(spark):
    rows = [(f"id{i}", T0 + i * 400, "z", str((i + 1) % 2), 60) for i in range(6)]
    root = table_root(spark, {"footfall": rows})
    got = footfall.zone_imbalance(spark, root).collect()
    assert sorted((r.n, r.gap) for r in got) == [(5, 60), (5, 60)]


def _ride(ride_id, is_start, ms, lon=-73.9, lat=40.7):
    when = dt.datetime.fromtimestamp(ms / 1000, UTC)
    return (ride_id, is_start, when, lon, lat, lon, lat, 1, ride_id, ride_id, when)


def test_long_rides_two_hour_limit(spark):
    hour = 3_600_000
    rows = [_ride(1, True, T0), _ride(1, False, T0 + hour),
            _ride(2, True, T0), _ride(2, False, T0 + 2 * hour),
            _ride(3, True, T0), _ride(3, False, T0 + 3 * hour),
            _ride(4, True, T0), _ride(4, True, T0),
            _ride(5, False, T0)]
    got = rides.long_rides(spark, table_root(spark, {"ride_events": rows}))
    assert sorted(r.ride_id for r in got.collect()) == [3, 4]


def test_ride_cleansing_box_edges(spark):
    # 40.5 is exact in float, so it tests the inclusive edge; 40.9 as a float lies above it.
    rows = [_ride(1, True, T0, -73.9, 40.5), _ride(2, True, T0, -73.75, 40.75),
            _ride(3, True, T0, -74.06, 40.7), _ride(4, True, T0, 0.0, 0.0),
            _ride(5, True, T0, -73.9, 40.49), _ride(6, True, T0, None, 40.7)]
    got = rides.ride_cleansing(spark, table_root(spark, {"ride_events": rows}))
    assert sorted(r.ride_id for r in got.collect()) == [1, 2]


def _at(r, name):
    return int(r[name].replace(tzinfo=UTC).timestamp() * 1000) - T0


def test_taxi_occupancy_counts_overlaps_once_and_cuts_at_hours(spark):
    minute = 60_000
    taxi_7 = {1: (530, 550), 2: (545, 560),  # overlap across 9:00
              3: (600, 720),  # two full hours
              4: (610, 620),  # inside ride 3
              5: (800, 800), 6: (900, 890)}  # never occupy it
    rows = [(*_ride(k, is_start, T0 + at * minute)[:8], 7 if is_start else 8, k, ARRIVED)
            for k, span in taxi_7.items() for is_start, at in zip((True, False), span)]
    rows += rows[:3] + [_ride(9, True, T0), _ride(10, False, T0)]
    got = rides.taxi_occupancy(spark, table_root(spark, {"ride_events": rows})).collect()
    assert sorted((r.taxi_id, _at(r, "hour_start") // minute, r.occupied_ms // minute, r.rides) for r in got) == [
        (7, 480, 10, 1), (7, 540, 20, 2), (7, 600, 60, 2), (7, 660, 60, 1)]


def test_ride_time_estimates_use_rides_ended_strictly_before(spark):
    spans = {1: (0, 100), 2: (10, 210), 3: (100, 150), 4: (101, None), 5: (8_000_000, 7_000_000),
             6: (8_000_001, 8_000_001)}  # hours later; ride 5 ends before it starts
    rows = [_ride(k, is_start, T0 + at) for k, span in spans.items()
            for is_start, at in zip((True, False), span) if at is not None]
    rows += [rows[0], rows[1], _ride(7, True, T0 + 9_000_000, lat=40.8), _ride(8, True, T0, lon=0.0)]
    got = rides.ride_time_estimates(spark, table_root(spark, {"ride_events": rows})).collect()
    assert sorted((r.ride_id, r.duration_ms, r.n, r.estimate_ms) for r in got) == [
        (1, 100, 0, None), (2, 200, 0, None), (3, 50, 0, None), (4, None, 1, 100.0),
        (5, None, 3, 350 / 3), (6, 0, 3, 350 / 3), (7, None, 0, None)]


def test_customer_history_joins_to_the_versions_of_the_trades(spark, small_root, odd_root):
    day = dt.timedelta(days=1)
    updates = [(1, ARRIVED + day, "b"), (1, ARRIVED, "a"), (1, ARRIVED, None), (1, ARRIVED, "Z"),
               (1, ARRIVED + 2 * day, "b"), (2, ARRIVED, None)]
    got = trades.customer_history(spark, table_root(spark, {"customer_updates": updates})).collect()
    day_ms = 86_400_000
    assert sorted((r.customer_id, _at(r, "valid_from"), r.valid_to and _at(r, "valid_to"), r.payload) for r in got) == [
        (1, 0, day_ms, "a"), (1, day_ms, 2 * day_ms, "b"), (1, 2 * day_ms, None, "b"), (2, 0, None, None)]
    for root in (small_root, odd_root):
        trades.customer_history(spark, root).createOrReplaceTempView("history")
        trades.read_table(spark, root, "trades").createOrReplaceTempView("all_trades")
        joined = spark.sql("""SELECT trade_id, t.customer_id, ts, valid_from, h.payload
            FROM all_trades t LEFT JOIN history h ON t.customer_id = h.customer_id
              AND valid_from <= ts AND (valid_to IS NULL OR ts < valid_to)""")
        expected = trades.asof_trade_join(spark, root)
        assert joined.exceptAll(expected).isEmpty() and expected.exceptAll(joined).isEmpty()


def test_colour_upsert_keeps_ids(spark):
    current = [("a" * 32, "red", 5), ("b" * 32, "green", 9)]
    det = [(1, T0, "red", None, "P1"), (1, T0 + 1, "red", None, "P2"),
           (2, T0 + 5_000, "blue", None, None), (3, T0, None, "x", None)]
    root = table_root(spark, {"color_counts": current, "detections": det})
    first = {r.color: (r.id, r["count"])
             for r in detections.colour_counts_upsert(spark, root).collect()}
    again = {r.color: (r.id, r["count"])
             for r in detections.colour_counts_upsert(spark, root).collect()}
    assert first == again
    assert first["red"] == ("a" * 32, 1) and first["green"] == ("b" * 32, 9)
    assert first["blue"][1] == 1 and first[detections.NO_COLOUR][1] == 1


def test_car_log_parse_law(spark):
    # Made-up telemetry lines covering each kind of malformed input.
    lines = ["car_id,ts_ms,speed_kmh,throttle,lat,lon", "", "1,1000,NaN,0.1,48.1,11.5",
             "1;1000;3.0", "1,,3.0,0.1,48.1,11.5", "1,1000,3.0,0.1,48.1,11.5,#x",
             "1,1000,3.0,0.1,48.1,11.5", "1,1000,3.0,0.1,48.1,11.5", " 1,1000,3.0,0.1,48.1,11.5"]
    root = table_root(spark, {"car_log": [(x,) for x in lines]})
    valid = cars.car_log_parse(spark, root)
    assert valid.count() == 2
    assert valid.columns == ["car_id", "ts", "speed", "throttle", "lat", "lon"]


def test_driving_segments_example(spark):
    lines = [(f"7,{T0 + i * 1000},{s},0.1,48.1,11.5",) for i, s in
             enumerate(["5.0", "7.0", "0.0", "0.0", "3.0", "0.0", "9.0"])]
    got = cars.driving_segments(spark, table_root(spark, {"car_log": lines}))
    assert sorted((r.n, r.max_speed) for r in got.collect()) == [(1, 3.0), (2, 7.0)]


def test_car_event_sort_matches_brute_force(spark, odd_root):
    got = cars.car_event_sort(spark, odd_root).toPandas()
    lines = pd.read_parquet(os.path.join(odd_root, "car_log.parquet"))["line"].tolist()
    valid = re.compile(VALID_LINE.replace(r"\z", r"\Z"))
    kept, seen = [], None
    for pos, line in enumerate(lines):
        if line is None or not valid.match(line):
            continue
        car, ts = int(line.split(",")[0]), int(line.split(",")[1])
        if seen is None or ts > seen - 30_000:
            kept.append((car, ts, pos))
        seen = ts if seen is None else max(seen, ts)
    expected = {}
    for car in {c for c, _, _ in kept}:
        mine = sorted((k for k in kept if k[0] == car), key=lambda k: (k[1], k[2]))
        for seq, (_, ts, _) in enumerate(mine, start=1):
            expected[(car, seq)] = ts
    found = {(int(r.car_id), int(r.seq)): int(r.ts.replace(tzinfo=UTC).timestamp() * 1000)
             for r in got.itertuples()}
    assert found == expected


def test_word_count_keeps_case(spark):
    # Made-up text with non-ASCII letters acting as separators.
    docs = [(1, "To be, or not to be", "en", "s", 19), (2, "naïve To", "en", "s", 8),
            (3, None, "en", "s", 0)]
    root = table_root(spark, {"documents": docs})
    got = {r.word: r.n for r in documents.word_count(spark, root).collect()}
    assert got == {"To": 2, "be": 2, "or": 1, "not": 1, "to": 1, "na": 1, "ve": 1}
    running = documents.word_count_running(spark, root).collect()
    assert {(r.doc_id, r.pos): r.running_n for r in running if r.word == "To"} == {
        (1, 1): 1, (2, 3): 2}


@pytest.mark.parametrize("bad", ["raise", "slow"])
def test_lookup_failure_fails_the_job(spark, bad):
    import time

    from eventflow.operators.enrich import enrich

    def lookup(v):
        if bad == "raise":
            raise RuntimeError("lookup failed")
        time.sleep(2)
        return "late"

    df = spark.range(3).withColumnRenamed("id", "v")
    with pytest.raises(Exception):
        enrich(df, "v", lookup, "r", "string", timeout_s=0.5).collect()


def test_keys_are_looked_up_once_per_message(spark, tmp_path):
    calls = str(tmp_path)

    def lookup(value):
        tempfile.mkstemp(dir=calls)
        return "k"

    rows = [_m(i, "c", T0 + i, i) for i in range(30)]
    got = enrichment.enrich_then_count(spark, table_root(spark, {"measurements": rows}), lookup).collect()
    assert sorted(r.running_n for r in got) == list(range(1, 31))
    assert len(os.listdir(calls)) == 30
