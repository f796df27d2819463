"""Live trades with the customer version valid at the trade time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.plans.trades import trades_with_versions
from eventflow.sinks.kept import KeptTable
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming.core import file_stream, folders
from eventflow.streaming.slices import Feed, Span, run_slices, written_rows

ENRICHED = "trade_id bigint, customer_id bigint, ts timestamp, version_ts timestamp, version_payload string"


def trade_enrichment_stream(spark: SparkSession, trades: str, updates: str, base: str | None = None,
                            close: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Attach to each trade of a live feed its customer's latest version at or before the trade.

    ``trades`` and ``updates`` are the folders of the two feeds, each read in time
    order.  A trade waits until both feeds have passed its time, so a version that
    is read after the trade still counts.  Of each customer's past only the latest
    version is kept.  Returns the trades written so far, each once.
    """
    where = folders(spark, "trade_enrichment_stream", base)
    latest = KeptTable(where.side("versions"), "customer_id bigint, ts timestamp, payload string", ["customer_id"])

    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, None]:
        new = rows.filter("trade_id is null").select("customer_id", "ts", "payload")
        traded = rows.filter("trade_id is not null").select("trade_id", "customer_id", "ts")
        known = latest.rows(rows.sparkSession, span.number).join(traded.select("customer_id"), "customer_id", "left_semi")
        out = trades_with_versions(traded, known.unionByName(new))
        order = F.struct("ts", F.col("payload").isNotNull(), "payload")
        latest.put(new.groupBy("customer_id").agg(F.max_by(F.struct("ts", "payload"), order).alias("v"))
                   .select("customer_id", "v.*"), span.number)
        return out, None

    def feed(source: str, table: str, **columns) -> DataFrame:
        rows = file_stream(spark, source, SCHEMAS[table], max_files_per_trigger=max_files_per_trigger)
        return rows.withColumns(columns).select("trade_id", "customer_id", "ts", "payload")

    both = feed(trades, "trades", payload=F.lit(None).cast("string")) \
        .union(feed(updates, "customer_updates", trade_id=F.lit(None).cast("bigint")))
    order = Feed(F.unix_micros("ts"), ["trade_id", "customer_id", "ts", "payload"],
                 of=F.when(F.col("trade_id").isNull(), "updates").otherwise("trades"), names=("trades", "updates"))
    run_slices(both, where, order, step, close)
    return written_rows(spark, where, ENRICHED)
