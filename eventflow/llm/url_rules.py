"""Allow and block pages by rules on hosts and paths, as a sorted sweep.

A host is rewritten with its labels reversed (``m.example.org`` becomes
``org.example.m.``).  All subdomains of a rule's host then lie in one interval
of the sort order, and intervals of different rules nest or lie apart.  Pages
and interval ends are sorted together; going through them in order, each page
sees the stack of rules whose intervals are open.  The stack at every interval
end follows from the rules alone, so a page needs only the last one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to the next ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    """The host's labels from last to first, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _interval_ends(rules: DataFrame) -> DataFrame:
    """Where the stack of open rules changes: key, and the rules open from there on."""
    rules = rules.select(host_key(F.col("host")).alias("key"),
                         F.struct((F.length("host") + F.length("path")).alias("length"),
                                  F.concat("host", "path").alias("rule"), "path", "verdict").alias("rule")).distinct()
    labels = F.split(F.col("key"), r"\.")
    enclosing = F.transform(F.sequence(F.lit(1), F.size(labels) - 1),
                            lambda n: F.concat(F.array_join(F.slice(labels, 1, n), "."), F.lit(".")))
    hosts = rules.select("key").distinct().select("key", F.explode(enclosing).alias("outer"))
    opened = hosts.join(rules.withColumnRenamed("key", "outer"), "outer")
    begins = opened.groupBy("key").agg(F.collect_list("rule").alias("open"))
    ends = opened.groupBy("key").agg(F.collect_list(F.when(F.col("outer") != F.col("key"), F.col("rule")))
                                     .alias("open"))
    after = F.concat(F.expr("left(key, length(key) - 1)"), F.lit("/"))
    return begins.union(ends.select(after.alias("key"), "open"))


def judged(pages: DataFrame, rules: DataFrame, default: str = "allow",
           part_rows: int = 100_000) -> DataFrame:
    """Judge every page by the longest rule that fits its url.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains when the url's path starts with the rule's; of equally long
    rules the last in code point order counts.  Adds host, path,
    rule (host and path of the rule, or null) and verdict (the rule's, else
    ``default``) to the rows of ``pages``, in place of columns of these names.
    A null url, or one without ``://``, has an empty host and path.

    Pages are dealt at random to parts of about ``part_rows`` rows, each swept
    by itself with all interval ends, so a host with very many pages is spread
    like any other.  The ends are copied to every part: rules are expected to
    be far fewer than pages.
    """
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parts = pages.count() // part_rows + int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ends = _interval_ends(rules)
    kind = ends.schema["open"].dataType
    points = pages.select(F.struct(*own).alias("page"), url_host(F.col("url")).alias("host"),
                          url_path(F.col("url")).alias("path")) \
        .withColumn("key", host_key(F.col("host"))).withColumn("open", F.lit(None).cast(kind)) \
        .withColumn("part", F.pmod(F.xxhash64("page"), F.lit(parts)))
    changes = ends.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    sweep = Window.partitionBy("part").orderBy("key", F.col("page").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fits = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    return points.unionByName(changes, allowMissingColumns=True) \
        .withColumn("stack", F.last("open", ignorenulls=True).over(sweep)) \
        .filter("page is not null") \
        .withColumn("found", F.array_max(fits)) \
        .select("page.*", "host", "path", F.col("found.rule").alias("rule"),
                F.coalesce("found.verdict", F.lit(default)).alias("verdict"))
