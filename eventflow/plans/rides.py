"""Taxi ride events: cleansing, popular places, search documents and long rides.

``ride_events`` holds a START and an END event per ride, each carrying both
end points of the ride.  Cleansing keeps events whose start and end points
both lie in the city box.  Popular places count events per grid cell (START
events by their start point, END events by their end point) in 15-minute
windows sliding every 5 minutes.  A long ride is a START with no END within
two hours.  Events of a ride are also paired into trips, which give the trip
table, the hours in which taxis were occupied, and estimates of ride times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.geo import CITY_BOX, CITY_GRID, cell_center_lat, cell_center_lon, grid_cell, in_box
from eventflow.functions.ids import content_id
from eventflow.functions.time import floor_millis, to_millis
from eventflow.operators.scan import running_scan
from eventflow.session import run_dir
from eventflow.sinks.search_index import write_bulk_requests
from eventflow.sinks.tables import written
from eventflow.sources.tables import read_table

POPULAR_MIN = 20
LONG_RIDE = "2 hours"
HOUR_MS = 3_600_000

_CLEAN_SQL = """
WITH c AS (SELECT * FROM ride_events
           WHERE start_lon BETWEEN -74.05 AND -73.70 AND start_lat BETWEEN 40.50 AND 40.90
             AND end_lon BETWEEN -74.05 AND -73.70 AND end_lat BETWEEN 40.50 AND 40.90)
"""


def cleanse(rides: DataFrame) -> DataFrame:
    """Keep events whose ride starts and ends inside the city box."""
    start_in = in_box(F.col("start_lon"), F.col("start_lat"), CITY_BOX)
    end_in = in_box(F.col("end_lon"), F.col("end_lat"), CITY_BOX)
    return rides.filter(start_in & end_in)


def ride_cleansing(spark: SparkSession, root: str) -> DataFrame:
    """Ride events whose start and end points both lie in the city box."""
    return written(cleanse(read_table(spark, root, "ride_events")), "ride_cleansing")


RIDE_CLEANSING_SQL = _CLEAN_SQL + "SELECT * FROM c"


#: What a trip takes over from one of its two events.
TRIP_DETAILS = ("taxi_id", "driver_id", "passenger_cnt", "start_lon", "start_lat", "end_lon", "end_lat")


def _of(is_start: bool, name: str) -> Column:
    """Within a ride's group, the value of ``name`` in its START or END event.

    Copies of an event are equal in every column, so the smallest value of a
    column is that event's value.
    """
    return F.min(F.when(F.col("is_start") == is_start, F.col(name)))


def ride_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per ride with its start, end and duration; details come from START, or else from END."""
    has_start = F.max(F.col("is_start"))
    details = [F.when(has_start, _of(True, name)).otherwise(_of(False, name)).alias(name) for name in TRIP_DETAILS]
    trips = read_table(spark, root, "ride_events").groupBy("ride_id").agg(
        _of(True, "event_ts").alias("start_ts"), _of(False, "event_ts").alias("end_ts"), *details)
    return written(trips.select("ride_id", "taxi_id", "driver_id", "passenger_cnt", "start_ts", "end_ts",
                                (to_millis("end_ts") - to_millis("start_ts")).alias("duration_ms"),
                                "start_lon", "start_lat", "end_lon", "end_lat"), "ride_trips")


RIDE_TRIPS_SQL = """
WITH e AS (SELECT DISTINCT * FROM ride_events)
, s AS (SELECT * FROM e WHERE is_start)
, f AS (SELECT * FROM e WHERE NOT is_start)
, pairs AS (SELECT s, f FROM s FULL JOIN f ON s.ride_id = f.ride_id)
, trips AS (SELECT CASE WHEN s.ride_id IS NOT NULL THEN s ELSE f END AS d, s.event_ts AS start_ts, f.event_ts AS end_ts
            FROM pairs)
SELECT d.ride_id, d.taxi_id, d.driver_id, d.passenger_cnt, start_ts, end_ts,
       epoch_ms(end_ts) - epoch_ms(start_ts) AS duration_ms, d.start_lon, d.start_lat, d.end_lon, d.end_lat
FROM trips
"""


def occupied_hours(rides: DataFrame) -> DataFrame:
    """Milliseconds of each epoch-aligned hour in which a taxi was on a ride, and the rides in it.

    Every ride is cut at the full hours, so a busy taxi's rides are spread over
    tasks by hour.  In ride order, a part adds only the time after the latest
    end of the parts before it, so overlapping rides count once.
    """
    trips = rides.groupBy("ride_id").agg(_of(True, "taxi_id").alias("taxi_id"),
                                         _of(True, "event_ts").alias("start_ts"),
                                         _of(False, "event_ts").alias("end_ts")) \
        .filter("end_ts > start_ts") \
        .select("ride_id", "taxi_id", to_millis("start_ts").alias("start"), to_millis("end_ts").alias("end"))
    hours = F.sequence(floor_millis(F.col("start"), HOUR_MS), F.col("end") - 1, F.lit(HOUR_MS).cast("long"))
    parts = trips.withColumn("hour", F.explode(hours)) \
        .withColumn("start", F.greatest("start", "hour")) \
        .withColumn("end", F.least("end", F.col("hour") + HOUR_MS))
    before = Window.partitionBy("taxi_id", "hour").orderBy("start", "end", "ride_id") \
        .rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(before)))
    return parts.withColumn("fresh", fresh).groupBy("taxi_id", "hour") \
        .agg(F.sum("fresh").alias("occupied_ms"), F.count(F.lit(1)).alias("rides")) \
        .select("taxi_id", F.timestamp_millis("hour").alias("hour_start"), "occupied_ms", "rides")


def taxi_occupancy(spark: SparkSession, root: str) -> DataFrame:
    """For each taxi and hour, how long it was on a ride."""
    return occupied_hours(read_table(spark, root, "ride_events"))


# Joins overlapping rides of a taxi into busy stretches first and cuts those at the hours.
TAXI_OCCUPANCY_SQL = """
WITH e AS (SELECT DISTINCT ride_id, is_start, event_ts, taxi_id FROM ride_events)
, r AS (SELECT s.taxi_id, s.ride_id, epoch_ms(s.event_ts) AS a, epoch_ms(f.event_ts) AS b
        FROM e s JOIN e f ON s.ride_id = f.ride_id AND s.is_start AND NOT f.is_start AND f.event_ts > s.event_ts)
, g AS (SELECT *, coalesce(a > max(b) OVER (PARTITION BY taxi_id ORDER BY a, b, ride_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM r)
, i AS (SELECT *, sum(opens::INT) OVER (PARTITION BY taxi_id ORDER BY a, b, ride_id ROWS UNBOUNDED PRECEDING) AS k
        FROM g)
, busy AS (SELECT taxi_id, min(a) AS a, max(b) AS b FROM i GROUP BY taxi_id, k)
, t AS (SELECT taxi_id, a, b, unnest(range(a // 3600000, (b - 1) // 3600000 + 1)) * 3600000 AS h FROM busy)
, n AS (SELECT taxi_id, unnest(range(a // 3600000, (b - 1) // 3600000 + 1)) * 3600000 AS h FROM r)
, per_hour AS (SELECT taxi_id, h, sum(least(b, h + 3600000) - greatest(a, h)) AS occupied_ms FROM t GROUP BY taxi_id, h)
, counted AS (SELECT taxi_id, h, count(*) AS rides FROM n GROUP BY taxi_id, h)
SELECT taxi_id, epoch_ms(h) AS hour_start, occupied_ms, rides FROM per_hour JOIN counted USING (taxi_id, h)
"""


def time_estimates(rides: DataFrame) -> DataFrame:
    """Each cleansed ride with the mean duration of the rides that had gone the same way before it.

    A ride is two moments of its pair of cells: its start asks for the totals
    so far, its end adds to them.  At equal times starts come first, so only
    rides that ended strictly earlier count.  A busy pair of cells is split
    over tasks by hour.
    """
    places = ("start_lon", "start_lat", "end_lon", "end_lat")
    trips = cleanse(rides.groupBy("ride_id").agg(
        _of(True, "event_ts").alias("start_ts"), _of(False, "event_ts").alias("end_ts"),
        *[_of(True, name).alias(name) for name in places]))
    took = F.when(F.col("end_ts") >= F.col("start_ts"), to_millis("end_ts") - to_millis("start_ts"))
    asks = F.struct(F.col("start_ts").alias("at"), F.lit(0).alias("ended"), F.lit(None).cast("long").alias("adds"))
    adds = F.struct(F.col("end_ts").alias("at"), F.lit(1).alias("ended"), F.col("duration_ms").alias("adds"))
    moments = trips.select("ride_id", "start_ts", "end_ts",
                           grid_cell(F.col("start_lon"), F.col("start_lat")).cast("int").alias("start_cell"),
                           grid_cell(F.col("end_lon"), F.col("end_lat")).cast("int").alias("end_cell"),
                           took.alias("duration_ms")) \
        .withColumn("moment", F.explode(F.when(F.col("duration_ms").isNull(), F.array(asks))
                                         .otherwise(F.array(asks, adds)))) \
        .select("ride_id", "start_cell", "end_cell", "duration_ms", "moment.*")
    hour = F.floor(to_millis("at") / F.lit(HOUR_MS))
    totals = running_scan(moments, ["start_cell", "end_cell"], ["at", "ended", "ride_id"], hour, seq=None,
                          sums={"n": "ended", "total": "adds"})
    return totals.filter("ended = 0").select("ride_id", "start_cell", "end_cell", "duration_ms", "n",
                                             F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("estimate_ms"))


def ride_time_estimates(spark: SparkSession, root: str) -> DataFrame:
    """Expected and true duration of each ride that starts and ends inside the city box."""
    return time_estimates(read_table(spark, root, "ride_events"))


RIDE_TIME_ESTIMATES_SQL = _CLEAN_SQL + """
, s AS (SELECT DISTINCT ride_id, event_ts AS start_ts,
          (floor((start_lon::DOUBLE + 74.05) / 0.0025) + 140 * floor((40.90 - start_lat::DOUBLE) / 0.0025))::INT AS start_cell,
          (floor((end_lon::DOUBLE + 74.05) / 0.0025) + 140 * floor((40.90 - end_lat::DOUBLE) / 0.0025))::INT AS end_cell
        FROM c WHERE is_start)
, f AS (SELECT DISTINCT ride_id, event_ts AS end_ts FROM ride_events WHERE NOT is_start)
, r AS (SELECT s.*, end_ts, CASE WHEN end_ts >= start_ts THEN epoch_ms(end_ts) - epoch_ms(start_ts) END AS duration_ms
        FROM s LEFT JOIN f USING (ride_id))
SELECT r.ride_id, r.start_cell, r.end_cell, r.duration_ms, count(p.ride_id) AS n, avg(p.duration_ms) AS estimate_ms
FROM r LEFT JOIN r p ON p.start_cell = r.start_cell AND p.end_cell = r.end_cell
                    AND p.duration_ms IS NOT NULL AND p.end_ts < r.start_ts
GROUP BY ALL
"""


def popular_cells(rides: DataFrame) -> DataFrame:
    """Counts per (cell, is_start, sliding window) with at least 20 events."""
    cell = F.when(F.col("is_start"), grid_cell(F.col("start_lon"), F.col("start_lat"), CITY_GRID)) \
            .otherwise(grid_cell(F.col("end_lon"), F.col("end_lat"), CITY_GRID))
    placed = cleanse(rides).select(cell.alias("cell"), "is_start", "event_ts")
    counts = (placed.groupBy("cell", "is_start",
                             F.window("event_ts", "15 minutes", "5 minutes").alias("w"))
                    .agg(F.count(F.lit(1)).alias("n")))
    return counts.filter(F.col("n") >= POPULAR_MIN).select(
        "cell", F.col("w.end").alias("window_end"), "is_start", "n")


def popular_places_of(rides: DataFrame) -> DataFrame:
    """Popular places with each cell given by the longitude and latitude of its centre."""
    cells = popular_cells(rides)
    return cells.select(cell_center_lon(F.col("cell"), CITY_GRID).alias("lon"),
                        cell_center_lat(F.col("cell"), CITY_GRID).alias("lat"),
                        "window_end", "is_start", "n")


def popular_places(spark: SparkSession, root: str) -> DataFrame:
    """Cells with at least 20 ride starts or ends in a sliding 15-minute window."""
    return popular_places_of(read_table(spark, root, "ride_events").select(
        "is_start", "event_ts", "start_lon", "start_lat", "end_lon", "end_lat"))


POPULAR_PLACES_SQL = _CLEAN_SQL + """
, p AS (SELECT is_start, epoch_ms(event_ts) AS ms,
          CASE WHEN is_start
               THEN floor((start_lon::DOUBLE + 74.05) / 0.0025) + 140 * floor((40.90 - start_lat::DOUBLE) / 0.0025)
               ELSE floor((end_lon::DOUBLE + 74.05) / 0.0025) + 140 * floor((40.90 - end_lat::DOUBLE) / 0.0025)
          END::BIGINT AS cell
        FROM c)
, w AS (SELECT cell, is_start, (ms // 300000) * 300000 + k * 300000 AS window_end
        FROM p, range(1, 4) r(k))
SELECT (-74.05 + ((cell % 140) + 0.5) * 0.0025)::DOUBLE AS lon,
       (40.90 - ((cell // 140) + 0.5) * 0.0025)::DOUBLE AS lat,
       epoch_ms(window_end) AS window_end, is_start, count(*) AS n
FROM w GROUP BY cell, is_start, window_end HAVING count(*) >= 20
"""


def place_documents(places: DataFrame) -> DataFrame:
    """Search documents of popular places, with an id stable across runs."""
    window_ms = to_millis("window_end")
    return places.select(
        content_id(F.col("lon"), F.col("lat"), window_ms, F.col("is_start")).alias("id"),
        window_ms.cast("string").alias("time"),
        F.concat_ws(",", F.col("lat").cast("string"), F.col("lon").cast("string")).alias("location"),
        F.col("is_start").cast("string").alias("is_start"),
        F.col("n").cast("string").alias("cnt"))


def popular_places_index(spark: SparkSession, root: str) -> DataFrame:
    """Popular places written as bulk index requests, one document per cell, window and kind."""
    docs = place_documents(popular_places(spark, root))
    out = run_dir(spark, "popular_places_index")
    write_bulk_requests(docs, out, index="popular-places")
    return docs


def long_ride_alerts(rides: DataFrame) -> DataFrame:
    """START events with no END of the same ride at most two hours after them."""
    starts = (rides.filter(F.col("is_start"))
                   .select("ride_id", "event_ts", "taxi_id", "driver_id")
                   .dropDuplicates(["ride_id"]))
    ends = rides.filter(~F.col("is_start")).select(
        F.col("ride_id").alias("end_ride_id"), F.col("event_ts").alias("end_ts"))
    ended = ((starts["ride_id"] == ends["end_ride_id"])
             & (ends["end_ts"] <= starts["event_ts"] + F.expr(f"INTERVAL {LONG_RIDE}")))
    return starts.join(ends, ended, "left_anti")


def long_rides(spark: SparkSession, root: str) -> DataFrame:
    """Cleansed rides that started and did not end within two hours."""
    rides = read_table(spark, root, "ride_events").select(
        "ride_id", "is_start", "event_ts", "taxi_id", "driver_id",
        "start_lon", "start_lat", "end_lon", "end_lat")
    return long_ride_alerts(cleanse(rides))


LONG_RIDES_SQL = _CLEAN_SQL + """
, s AS (SELECT DISTINCT ride_id, event_ts, taxi_id, driver_id FROM c WHERE is_start)
SELECT * FROM s WHERE NOT EXISTS (
  SELECT 1 FROM c e WHERE NOT e.is_start AND e.ride_id = s.ride_id
    AND e.event_ts <= s.event_ts + INTERVAL 2 HOUR)
"""
