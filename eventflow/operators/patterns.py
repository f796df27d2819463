"""Sequence patterns over each key's events, evaluated with window functions.

Stage conditions are ``Column`` predicates (null counts as false).  Two kinds
of pattern cover the event-processing jobs:

* ``match_chain``: a fixed chain of stages.  Each later stage is either the
  very next event after the previous stage (``NEXT``, strict contiguity) or
  the first later event meeting its condition (``FOLLOWED_BY``).  Every event
  may start a match, so overlapping matches are all reported.
* ``match_ranges``: a loop stage.  Every range i..j of qualifying events whose
  time span stays under a limit, optionally requiring the range to be
  adjacent (no other event between) and of a least length.

Chains are built from the last stage backwards: each row carries, as a nested
struct, the rest of the match that starts at it; ``lead`` reaches the next
row and a running ``last(..., ignorenulls)`` in descending order reaches the
first later qualifying row.  Both are linear-time window frames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEXT = "next"
FOLLOWED_BY = "followed_by"


@dataclass(frozen=True)
class Stage:
    """A pattern stage: its name, condition, and link to the previous stage."""

    name: str
    condition: Column
    contiguity: str = NEXT


def match_chain(events: DataFrame, partition_by: Sequence[str], order_by: Sequence[str],
                stages: Sequence[Stage], fields: Sequence[str], *, time_col: str,
                within_ms: int | None = None, carry: Sequence[str] = (),
                around: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per match of ``stages``; one struct column of ``fields`` per stage.

    ``order_by`` must be a total order within ``partition_by``.  With
    ``within_ms`` the last stage's ``time_col`` minus the first's must be
    below it.  Columns named in ``carry`` are kept from the first event's row,
    and so are those of ``around``: window expressions over all the events,
    computed last so that no sort has to carry what they collect.
    """
    around = dict(around or {})
    if not stages:
        raise ValueError("a pattern needs at least one stage")
    if within_ms is not None and time_col not in fields:
        fields = [*fields, time_col]
    asc = Window.partitionBy(*partition_by).orderBy(*[F.col(c).asc() for c in order_by])
    desc = Window.partitionBy(*partition_by).orderBy(*[F.col(c).desc() for c in order_by])
    later = desc.rowsBetween(Window.unboundedPreceding, -1)
    row = [F.col(f).alias(f) for f in fields]

    d = events
    k = len(stages) - 1
    d = d.withColumn(f"__m{k}", F.when(stages[k].condition, F.struct(*row)))
    for i in range(k - 1, -1, -1):
        nxt_stage = stages[i + 1]
        if nxt_stage.contiguity == NEXT:
            rest = F.lead(f"__m{i + 1}").over(asc)
        elif nxt_stage.contiguity == FOLLOWED_BY:
            holder = F.when(nxt_stage.condition, F.struct(F.col(f"__m{i + 1}").alias("v")))
            rest = F.last(holder, ignorenulls=True).over(later).getField("v")
        else:
            raise ValueError(f"unknown contiguity {nxt_stage.contiguity!r}")
        d = d.withColumn(f"__r{i}", rest)
        d = d.withColumn(f"__m{i}", F.when(stages[i].condition & F.col(f"__r{i}").isNotNull(),
                                          F.struct(*row, F.col(f"__r{i}").alias("__rest"))))
    d = (d.withColumns(around) if around else d).filter(F.col("__m0").isNotNull())

    out_cols = [F.col(c) for c in [*carry, *around]]
    node = F.col("__m0")
    for i, stage in enumerate(stages):
        out_cols.append(F.struct(*[node.getField(f).alias(f) for f in fields]).alias(stage.name))
        if i < k:
            node = node.getField("__rest")
    result = d.select(*out_cols)
    if within_ms is not None:
        span = (F.col(f"{stages[-1].name}.{time_col}") - F.col(f"{stages[0].name}.{time_col}"))
        result = result.filter(span < F.lit(within_ms))
    return result


def match_ranges(events: DataFrame, partition_by: Sequence[str], time_col: str, id_col: str,
                 qualify: Column, within_ms: int, *, min_len: int = 1, contiguous: bool = False,
                 sums: Mapping[str, Column] | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Every range i..j of qualifying events with ``time(j) - time(i) < within_ms``.

    Events are ordered by (``time_col``, ``id_col``), a total order.  Without
    ``contiguous`` the non-qualifying events between are skipped; with it a
    range may not span one.  Output: ``carry`` columns and ``time_col`` /
    ``id_col`` of the first event, ``last_id``, ``last_time``, ``n`` (events
    in the range), and for each entry of ``sums`` the sum over the range.
    """
    sums = dict(sums or {})
    part = list(partition_by)
    order = [F.col(time_col), F.col(id_col)]
    d = events.withColumn("__q", F.coalesce(qualify, F.lit(False)))
    for name, expr in sums.items():
        d = d.withColumn(f"__v_{name}", F.coalesce(expr, F.lit(0)).cast("bigint"))
    if contiguous:
        run_w = Window.partitionBy(*part).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, Window.currentRow)
        d = d.withColumn("__island", F.sum(F.when(F.col("__q"), 0).otherwise(1)).over(run_w))
        part = part + ["__island"]
    d = d.filter(F.col("__q"))
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    for name in sums:
        d = d.withColumn(f"__cs_{name}", F.sum(f"__v_{name}").over(upto))
    reach = Window.partitionBy(*part).orderBy(F.col(time_col)).rangeBetween(0, within_ms - 1)
    elem = F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("id"),
                    *[F.col(f"__cs_{n}").alias(f"cs_{n}") for n in sums])
    d = d.withColumn("__cand", F.collect_list(elem).over(reach))
    me_t, me_id = F.col(time_col), F.col(id_col)
    d = d.withColumn("__cand", F.array_sort(F.filter(
        "__cand", lambda x: (x["t"] > me_t) | ((x["t"] == me_t) & (x["id"] >= me_id)))))
    d = d.select("*", F.posexplode("__cand").alias("__pos", "__last"))
    d = d.withColumn("n", (F.col("__pos") + 1).cast("int")).filter(F.col("n") >= min_len)
    cols = [F.col(c) for c in carry] + [me_t, me_id,
                                        F.col("__last.id").alias("last_id"),
                                        F.col("__last.t").alias("last_time"), F.col("n")]
    for name in sums:
        total = F.col(f"__last.cs_{name}") - F.col(f"__cs_{name}") + F.col(f"__v_{name}")
        cols.append(total.alias(name))
    return d.select(*cols)
