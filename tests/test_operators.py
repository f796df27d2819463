"""Operators against brute-force answers, with bucket and frame edges crossed on purpose."""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.operators.enrich import _results, enrich
from eventflow.operators.frames import FRAME, OWNED, time_frames
from eventflow.operators.joins import asof_join, interval_join
from eventflow.operators.patterns import FOLLOWED_BY, NEXT, Stage, match_chain, match_ranges
from eventflow.operators.scan import running_scan
from eventflow.operators.sessions import gap_sessions, stop_segments
from eventflow.sources.car_log import VALID_LINE


def _random_rows(seed: int, n: int = 400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        value = None if rnd.random() < 0.1 else rnd.randint(-50, 500)
        rows.append((rnd.choice(["x", "y", "z"]), rnd.randint(0, 300), i, value))
    return rows


def test_running_scan_matches_brute_force(spark):
    rows = _random_rows(7)
    df = spark.createDataFrame(rows, "k string, t long, id long, v long")
    got = running_scan(df, ["k"], ["t", "id"], F.floor(F.col("t") / 7),
                       sums={"s": F.col("v")}, maxes={"m": F.col("v")},
                       maxes_before={"mb": F.col("v")}, firsts={"f": F.col("v")}).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "t", "id", "v"]).sort_values(["k", "t", "id"])
    expected = {}
    for _, grp in pdf.groupby("k"):
        seen, total, best, first = [], None, None, None
        for n, (_, r) in enumerate(grp.iterrows(), start=1):
            v = None if pd.isna(r.v) else int(r.v)
            if n == 1:
                first = v
            before = best
            if v is not None:
                total = v if total is None else total + v
                best = v if best is None else max(best, v)
            expected[int(r.id)] = (n, total, best, before, first)
            seen.append(v)
    for r in got.itertuples():
        def val(x):
            return None if pd.isna(x) else int(x)
        assert (r.seq, val(r.s), val(r.m), val(r.mb), val(r.f)) == expected[r.id]
    assert len(got) == len(rows)


def test_unkeyed_scan_numbers_rows(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "i")
    got = running_scan(df, [], ["i"], F.floor(F.col("i") / 37), seq="seq")
    assert got.filter(F.col("seq") != F.col("i") + 1).count() == 0


def _symbols(spark, text: str, step_ms: int = 300):
    rows = [("k", i * step_ms, i, int(s)) for i, s in enumerate(text.split())]
    return spark.createDataFrame(rows, "k string, t long, pos long, s int")


def _chain_positions(spark, stages):
    ev = _symbols(spark, "1 2 2 3 1 2 5 1 4 5 2 1 6")
    framed = time_frames(ev, F.col("t"), 2000, ahead_ms=2000)
    found = match_chain(framed, ["k", FRAME], ["t", "pos"], stages, ["pos", "t"],
                        time_col="t", within_ms=2000, carry=[OWNED]).filter(F.col(OWNED))
    cols = [F.col(f"{s.name}.pos") for s in stages]
    return sorted(tuple(r) for r in found.select(*cols).collect())


def test_next_and_followed_by_counts(spark):
    one, two = F.col("s") == 1, F.col("s") == 2
    assert _chain_positions(spark, [Stage("a", one), Stage("b", two, NEXT)]) == [(0, 1), (4, 5)]
    assert _chain_positions(spark, [Stage("a", one), Stage("b", two, FOLLOWED_BY)]) == [
        (0, 1), (4, 5), (7, 10)]
    assert _chain_positions(spark, [Stage("a", one), Stage("b", two, NEXT),
                                    Stage("c", two, FOLLOWED_BY)]) == [(0, 1, 2), (4, 5, 10)]
    assert _chain_positions(spark, [Stage("a", one), Stage("b", two, NEXT),
                                    Stage("c", two, NEXT)]) == [(0, 1, 2)]


def test_within_is_strict(spark):
    rows = [("k", 0, 0, 1), ("k", 9_999, 1, 2), ("k", 20_000, 2, 1), ("k", 30_000, 3, 2)]
    ev = spark.createDataFrame(rows, "k string, t long, pos long, s int")
    found = match_chain(ev, ["k"], ["t", "pos"],
                        [Stage("a", F.col("s") == 1), Stage("b", F.col("s") == 2, NEXT)],
                        ["pos"], time_col="t", within_ms=10_000)
    assert [r.a.pos for r in found.collect()] == [0]


def test_ranges_count_all_sub_ranges(spark):
    ev = spark.createDataFrame([("k", 500 + i * 100, i, 1) for i in range(10)],
                               "k string, t long, id long, s int")
    framed = time_frames(ev, F.col("t"), 1_000, ahead_ms=1_000)
    found = match_ranges(framed, ["k", FRAME], "t", "id", F.lit(True), 1_000,
                         carry=[OWNED]).filter(F.col(OWNED))
    assert found.count() == 55


def test_until_splits_on_stops(spark):
    rows = [("k", i * 100, i, v) for i, v in enumerate([10, 20, 60, 30])]
    ev = spark.createDataFrame(rows, "k string, t long, id long, v long")
    found = match_ranges(ev, ["k"], "t", "id", ~(F.col("v") > 50), 10_000, contiguous=True,
                         sums={"total": F.col("v")})
    got = sorted((r.id, r.last_id, r.n, r.total) for r in found.collect())
    assert got == [(0, 0, 1, 10), (0, 1, 2, 30), (1, 1, 1, 20), (3, 3, 1, 30)]


def test_gap_sessions_merge_exact_gap(spark):
    rows = [("k", 0, 0), ("k", 8_000, 1), ("k", 17_000, 2)]
    ev = spark.createDataFrame(rows, "k string, t long, id long")
    got = gap_sessions(ev, ["k"], "t", "id", 8_000, {"n": F.count(F.lit(1))}, frame_ms=9_000)
    assert sorted((r.session_start_ms, r.session_last_ms, r.n) for r in got.collect()) == [
        (0, 8_000, 2), (17_000, 17_000, 1)]


def test_stop_segments_skip_open_tail(spark):
    speeds = [5, 7, 0, 0, 3, 0, 9]
    ev = spark.createDataFrame([("car", i, float(s)) for i, s in enumerate(speeds)],
                               "car string, t long, speed float")
    got = stop_segments(ev, ["car"], ["t"], F.col("speed") == 0, F.floor(F.col("t") / 2),
                        {"speeds": F.sort_array(F.collect_list("speed"))})
    assert sorted(tuple(r.speeds) for r in got.collect()) == [(3.0,), (5.0, 7.0)]


def test_interval_join_bounds(spark):
    left = spark.createDataFrame([("c", 1, 10_000)], "k string, a long, ta long")
    right = spark.createDataFrame([("c", 1, 7_999), ("c", 2, 8_000), ("c", 3, 12_999),
                                   ("c", 4, 13_000)], "k string, b long, tb long")
    got = interval_join(left, right, ["k"], "ta", "tb", -2_000, 3_000, bucket_ms=1_000)
    assert sorted(r.b for r in got.collect()) == [2, 3]


def test_asof_join_picks_latest_version(spark):
    versions = spark.createDataFrame([(1, 10, "v10"), (1, 20, "v20")], "c long, t long, p string")
    trades = spark.createDataFrame([(1, 5, 100), (1, 10, 101), (1, 25, 102), (2, 30, 103)],
                                   "c long, t long, id long")
    got = asof_join(trades, versions, ["c"], "t", F.struct(F.col("t").alias("vt"), F.col("p")),
                    left_id="id", bucket_of=lambda t: F.floor(t / 8))
    found = {r.id: (r.version.p if r.version else None) for r in got.collect()}
    assert found == {100: None, 101: "v10", 102: "v20", 103: None}


@pytest.mark.parametrize("ordered", [True, False])
def test_one_slow_lookup_among_fast_ones_fails_the_job(spark, ordered):
    def lookup(value):
        time.sleep(0.9 if value == 7 else 0)
        return str(value)

    rows = spark.range(40).coalesce(1)
    with pytest.raises(Exception, match="a lookup took"):
        enrich(rows, "id", lookup, "answer", "string", timeout_s=0.4, ordered=ordered).collect()
    assert enrich(rows, "id", lookup, "answer", "string", timeout_s=5, ordered=ordered).count() == 40


def test_telemetry_line_must_end_after_its_last_number(spark):
    lines = spark.createDataFrame([("1,2,3,4,5,6",), ("1,2,3,4,5,6\r",), ("1,2,3,4,5,6\n",)], "line string")
    assert lines.filter(lines.line.rlike(VALID_LINE)).count() == 1


def test_lookups_cost_no_hand_over_each():
    class Counting(ThreadPoolExecutor):
        handed = 0

        def submit(self, *args):
            self.handed += 1
            return super().submit(*args)

    with Counting(4) as pool:
        got = _results(list(range(1000)), str, pool, 4, 5.0)
    assert sorted(got) == [(i, str(i)) for i in range(1000)]
    assert pool.handed <= 4


def test_running_scan_sorts_its_rows_once(spark):
    df = spark.createDataFrame([("x", 1, 5), ("x", 9, 6)], "k string, t int, v int")
    scanned = running_scan(df, ["k"], ["t"], F.floor(F.col("t") / 7), sums={"total": "v"})
    assert scanned._jdf.queryExecution().optimizedPlan().toString().count("row_number()") == 1
    assert sorted((r.t, r.seq, r.total) for r in scanned.collect()) == [(1, 1, 5), (9, 2, 11)]


def test_collected_surroundings_are_not_sorted(spark):
    around = {"seen": F.collect_list("t").over(Window.partitionBy("k").orderBy("t"))}
    df = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3)], "k string, t int")
    found = match_chain(df, ["k"], ["t"], [Stage("a", F.col("t") < 3), Stage("b", F.col("t") == 3, FOLLOWED_BY)],
                        ["t"], time_col="t", around=around)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("collect_list") < plan.index("last(")
    assert sorted((r.a.t, r.seen) for r in found.collect()) == [(1, [1]), (2, [1, 2])]
