"""Every job with a DuckDB statement returns the same rows on the small and odd tables."""

from __future__ import annotations

import pytest

from eventflow.plans import (cars, detections, documents, edits, enrichment, feeds, footfall,
                             measurements, racks, rides, sensor_patterns, sightings, trades)
from tests.oracle import assert_same

JOBS = [
    (measurements, ["tumbling_window_sum", "table_window_sum", "window_all_sum",
                    "sliding_window_count", "session_window_count", "count_window",
                    "window_field_sum", "arrival_time_window", "late_rows_report", "group_total",
                    "running_sum", "running_max", "row_with_max", "running_reduce",
                    "retract_changelog", "side_output", "code_data_filter", "code_or_filter",
                    "merged_threshold_alerts"]),
    (feeds, ["window_join", "window_join_swapped", "window_semi_left", "window_semi_right",
             "window_outer_left", "window_outer_right", "window_cogroup_sorted", "interval_join",
             "shared_key_count"]),
    (sensor_patterns, ["pattern_next", "pattern_followed_by", "pattern_mixed_chain",
                       "pattern_times", "pattern_times_consecutive", "pattern_one_or_more",
                       "pattern_one_or_more_consecutive", "pattern_until",
                       "pattern_times_or_more"]),
    (enrichment, ["enrich_then_count", "ordered_async_lookup", "unordered_async_lookup"]),
    (racks, ["rack_hot_readings", "rack_temperature_warnings", "rack_temperature_alerts"]),
    (footfall, ["zone_imbalance", "zone_imbalance_repeats"]),
    (rides, ["ride_cleansing", "ride_trips", "taxi_occupancy", "ride_time_estimates",
             "popular_places", "long_rides"]),
    (cars, ["car_log_parse", "driving_sessions", "driving_segments"]),
    (edits, ["edit_volume"]),
    (trades, ["asof_trade_join", "customer_history"]),
    (sightings, ["watch_list_match"]),
    (documents, ["word_count", "word_count_running"]),
    (detections, ["colour_counts_upsert", "object_counts_from_db", "detections_to_topic"]),
]

CASES = [(mod, name) for mod, names in JOBS for name in names]


@pytest.mark.parametrize("module,name", CASES, ids=[n for _, n in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, small_root, odd_root, module, name, which):
    root = small_root if which == "small" else odd_root
    job = getattr(module, name)
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, root), sql, root)
