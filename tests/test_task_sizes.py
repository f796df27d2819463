"""Tasks of the measurement jobs take a bounded number of rows, however large the table."""

from __future__ import annotations

import pytest

from eventflow.operators import frames
from eventflow.plans import enrichment, measurements, sensor_patterns
from eventflow.sources.tables import SCHEMAS


def land_600_rows(spark, tmp_path):
    rows = spark.range(600).selectExpr(
        "id msg_id", "'a' source", "string(id % 7) code", "id * 900 create_time", "id % 90 data",
        "timestamp_millis(id * 900) arrival_ts")
    rows.selectExpr(*[f"cast({f.name} as {f.dataType.simpleString()}) {f.name}"
                      for f in spark.createDataFrame([], SCHEMAS["measurements"]).schema]) \
        .write.parquet(f"{tmp_path}/measurements.parquet")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [sensor_patterns.pattern_until, sensor_patterns.pattern_mixed_chain,
                                 sensor_patterns.pattern_combinations, measurements.sliding_window_count,
                                 measurements.table_window_sum])
def test_larger_tables_are_spread_over_more_tasks(spark, tmp_path, monkeypatch, job):
    land_600_rows(spark, tmp_path)
    before = sorted(map(str, job(spark, str(tmp_path)).collect()))
    monkeypatch.setattr(frames, "TASK_ROWS", 60)
    spread = job(spark, str(tmp_path))
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert ", 10), REPARTITION_BY_NUM" in plan
    assert sorted(map(str, spread.collect())) == before


@pytest.mark.parametrize("job", [sensor_patterns.pattern_combinations,
                                 sensor_patterns.pattern_one_or_more_consecutive,
                                 sensor_patterns.pattern_mixed_chain])
def test_partitions_of_larger_tables_are_not_merged(spark, tmp_path, monkeypatch, job):
    land_600_rows(spark, tmp_path)
    monkeypatch.setattr(frames, "TASK_ROWS", 200)
    assert ", 4), REPARTITION_BY_NUM" in plan_of(job(spark, str(tmp_path)))


def test_window_sums_of_larger_tables_are_not_merged(spark, tmp_path, monkeypatch):
    land_600_rows(spark, tmp_path)
    monkeypatch.setattr(frames, "TASK_ROWS", 200)
    plans = []
    monkeypatch.setattr(measurements, "written", lambda df, job: plans.append(plan_of(df)) or df)
    measurements.tumbling_window_sum(spark, str(tmp_path))
    assert plans[0].count(", 4), REPARTITION_BY_NUM") == 2


def test_lookups_of_larger_tables_are_spread_over_more_tasks(spark, tmp_path, monkeypatch):
    land_600_rows(spark, tmp_path)
    monkeypatch.setattr(frames, "TASK_ROWS", 60)
    assert "RoundRobinPartitioning(12)" in plan_of(enrichment.unordered_async_lookup(spark, str(tmp_path)))


@pytest.mark.parametrize("job, shuffles", [(measurements.window_all_sum, 1), (measurements.arrival_time_window, 1),
                                           (measurements.late_rows_report, 1), (measurements.table_window_sum, 2),
                                           (measurements.window_field_sum, 2)])
def test_sums_of_larger_tables_are_not_merged(spark, tmp_path, monkeypatch, job, shuffles):
    land_600_rows(spark, tmp_path)
    monkeypatch.setattr(frames, "TASK_ROWS", 200)
    assert plan_of(job(spark, str(tmp_path))).count(", 4), REPARTITION_BY_NUM") == shuffles
