"""Jobs without a SQL statement, checked against brute-force Python over small tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from eventflow.plans import detections, sensor_patterns
from tests.helpers import table_root

T0 = 1_748_822_400_000  # 2025-06-02 00:00 UTC in epoch ms
ARRIVED = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)


def _measurements(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows, msg_id = [], 0
    for code in ["00000001", "00000002", " 00000002"]:
        t = T0 + 55_000  # close to a one-minute frame edge
        for _ in range(60):
            t += rng.choice([0, 300, 900, 2_500, 4_000])
            msg_id += 1
            data = rng.choice([None, 3, 20, 49, 50, 999, 1001, 5000])
            rows.append((msg_id, "a", code, t, data, ARRIVED))
            if rng.random() < 0.1:
                rows.append((msg_id, "a", code, t, data, ARRIVED))  # a redelivered copy
    rows.append((msg_id + 1, "b", None, T0, 1, ARRIVED))
    return rows


def _brute_combinations(rows: list[tuple]) -> set:
    distinct = {r[0]: r for r in rows if r[2] is not None}.values()
    out = set()
    for code in {r[2] for r in distinct}:
        ev = sorted((r[3], r[0], r[4]) for r in distinct if r[2] == code)
        for i, (ti, idi, di) in enumerate(ev):
            if di is None or di >= 50:
                continue
            later = [e for e in ev[i + 1:] if e[2] is not None and e[2] > 1000]
            if not later or later[0][0] - ti >= 10_000:
                continue
            first = later[0]
            optional = tuple(e[1] for e in later[1:] if e[0] - ti < 10_000)
            out.add((code, idi, first[1], optional, float(2 ** len(optional))))
    return out


def test_pattern_combinations_match_brute_force(spark):
    for seed in (1, 2):
        rows = _measurements(seed)
        root = table_root(spark, {"measurements": rows})
        got = {(r.code, r.first_msg_id, r.second_msg_id, tuple(r.optional_msg_ids), r.combinations)
               for r in sensor_patterns.pattern_combinations(spark, root).collect()}
        assert got == _brute_combinations(rows)
        assert got, "the sample should contain matches"


def test_expand_combinations_lists_every_subset(spark):
    rows = _measurements(3)
    root = table_root(spark, {"measurements": rows})
    matches = sensor_patterns.pattern_combinations(spark, root)
    got = sorted((r.code, r.first_msg_id, tuple(r.loop_msg_ids))
                 for r in sensor_patterns.expand_combinations(matches).collect())
    expected = []
    for code, first, second, optional, _n in _brute_combinations(rows):
        for picked in itertools.product([False, True], repeat=len(optional)):
            loop = (second, *[o for o, keep in zip(optional, picked) if keep])
            expected.append((code, first, loop))
    assert got == sorted(expected)


def test_detections_copy_is_replay_safe(spark):
    rows = [(1, T0, "Red", None, "AB1"), (1, T0, "Red", None, "AB1"),
            (1, T0, "red ", None, "AB1"), (2, T0 + 5, None, None, None),
            (12, T0 + 5, "红", "Blue", None)]
    root = table_root(spark, {"detections": rows})
    first = detections.detections_db_copy(spark, root).collect()
    again = detections.detections_db_copy(spark, root).collect()
    assert len(first) == 4
    assert sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert len({r.id for r in first}) == 4
    assert {(r.objtype, r.color1) for r in first} == {(1, "Red"), (1, "red "), (2, None), (12, "红")}
