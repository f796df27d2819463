"""The finished plans of jobs with running aggregates read each table once."""

import pytest

from eventflow.plans import cars, documents, feeds, measurements, rides, trades


@pytest.mark.parametrize(("job", "tables"), [
    (measurements.running_sum, 1), (measurements.running_max, 1), (measurements.running_reduce, 1),
    (measurements.count_window, 1), (measurements.session_window_count, 1),
    (measurements.retract_changelog, 1), (feeds.shared_key_count, 1),
    (cars.driving_sessions, 1), (cars.driving_segments, 1), (cars.car_event_sort, 1),
    (documents.word_count_running, 1), (trades.asof_trade_join, 2),
    (rides.ride_time_estimates, 1), (rides.taxi_occupancy, 1)], ids=lambda x: getattr(x, "__name__", None))
def test_tables_are_read_once(spark, small_root, job, tables):
    result = job(spark, small_root)
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == tables


def test_customer_versions_are_shuffled_once(spark, small_root):
    result = trades.valid_periods(trades.read_table(spark, small_root, "customer_updates"))
    result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 1
    assert plan.count("REPARTITION_BY_COL") - plan.count("ReusedExchange") <= 1
