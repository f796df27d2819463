"""Archived taxi rides: text lines with a declared layout, and a quarantine for those that don't fit.

One event per line, fields separated by commas, an empty field for a missing
passenger count.  Times are UTC with up to six decimals of a second.  Archives may
be compressed; Spark unpacks them by the file's ending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WHOLE = r"-?[0-9]{1,19}"
_FLOAT = r"-?(?:[0-9]+(?:\.[0-9]+)?(?:E-?[0-9]+)?|Infinity)|NaN"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"

#: The fields of a line in order: column, type and pattern.
LAYOUT = [("ride_id", "bigint", _WHOLE), ("is_start", "boolean", "START|END"), ("event_ts", "timestamp", _TIME),
          ("start_lon", "float", _FLOAT), ("start_lat", "float", _FLOAT), ("end_lon", "float", _FLOAT),
          ("end_lat", "float", _FLOAT), ("passenger_cnt", "smallint", f"(?:{_WHOLE})?"), ("taxi_id", "bigint", _WHOLE),
          ("driver_id", "bigint", _WHOLE), ("arrival_ts", "timestamp", _TIME)]


def parse_rides(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``value`` lines into typed ride events and the lines that don't fit the layout.

    A line fits if every field has its pattern and a value its type can hold.
    Every line is in one of the two results, an empty or null one in the second.
    """
    shaped = F.col("value").rlike("^" + ",".join(f"(?:{pattern})" for _, _, pattern in LAYOUT) + r"\z")
    fields = F.split("value", ",", -1)
    typed, fits = [], F.lit(True)
    for i, (name, kind, _) in enumerate(LAYOUT):
        text = fields[i]
        value = {"boolean": text == "START", "timestamp": F.concat(text, F.lit("Z")).try_cast("timestamp")} \
            .get(kind, text.try_cast(kind))
        typed.append(F.when(shaped, value).alias(name))
        fits = fits & (F.col(name).isNotNull() | (F.lit(name == "passenger_cnt") & (F.get(fields, F.lit(i)) == "")))
    parsed = lines.select("value", *typed).withColumn("fits", F.coalesce(fits, F.lit(False)))
    return parsed.filter("fits").drop("value", "fits"), parsed.filter("not fits").select("value")
