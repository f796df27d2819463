"""Files that jobs write for other systems, and folders they must leave alone."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from eventflow.plans import rides
from eventflow.sinks.search_index import write_bulk_requests
from eventflow.sinks.topic import json_messages, write_landed
from tests.helpers import table_root


def test_bulk_requests_pair_an_action_with_its_document(spark, tmp_path):
    docs = spark.createDataFrame([("a", 'say "hi"\nthere', 1), ("b", None, 2)], "id string, text string, n int")
    write_bulk_requests(docs.coalesce(1), str(tmp_path / "requests"), index="notes")
    lines = [json.loads(row.value) for row in spark.read.text(str(tmp_path / "requests")).collect()]
    found = {action["index"]["_id"]: (action["index"]["_index"], doc)
             for action, doc in zip(lines[::2], lines[1::2], strict=True)}
    assert found == {"a": ("notes", {"text": 'say "hi"\nthere', "n": 1}), "b": ("notes", {"n": 2})}


def test_popular_places_become_documents_with_ids_that_stay(spark):
    midnight = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
    # Twenty rides start in one cell, which makes it popular; nineteen end there.
    events = [(k, is_start, midnight, -73.899, 40.701, -73.899, 40.701, 1, k, k, midnight)
              for k in range(20) for is_start in (True, False) if is_start or k]
    root = table_root(spark, {"ride_events": events})
    docs = rides.popular_places_index(spark, root).collect()
    minutes = sorted((int(d.time) - int(midnight.timestamp() * 1000)) // 60_000 for d in docs)
    assert minutes == [5, 10, 15] and {(d.is_start, d.cnt) for d in docs} == {("true", "20")}
    for d in docs:
        assert [float(x) for x in d.location.split(",")] == pytest.approx([40.70125, -73.89875])
    assert len({d.id for d in docs}) == 3
    assert sorted(docs) == sorted(rides.popular_places_index(spark, root).collect())


def test_writers_leave_an_existing_folder_alone(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    rows = spark.createDataFrame([("a", 1)], "id string, n int")
    with pytest.raises(AnalysisException):
        write_bulk_requests(rows, str(tmp_path), index="notes")
    with pytest.raises(AnalysisException):
        write_landed(json_messages(rows), str(tmp_path))
    assert (tmp_path / "mine.txt").read_text() == "keep"
