"""Running (prefix) aggregates per key that stay parallel on hot keys.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a key holding a third of the data becomes a third of the job in
one task.  ``running_scan`` splits each key into buckets of a column that
rises with the order (usually a time bucket), computes the aggregates inside
each (key, bucket) in parallel, and adds the totals of the key's earlier
buckets.  The per-bucket totals are small (one row per key and bucket), and
their prefix is another small window.  The input is read once: one shuffle of
the data, on (key, bucket), serves both the rows and the totals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "__scan_bucket"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _kept_whole(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df``, with all of its columns in use.

    Two plans that start from the same rows share one shuffle only if they ask
    it for the same columns.  The optimizer can't prune what ``stack`` takes in,
    so whatever each plan needs later, the shuffle below stays the same.
    """
    rest = [f"`{c}`" for c in df.columns if c not in keys]
    if not rest:
        return df
    names = ", ".join(rest)
    return df.selectExpr(*[f"`{k}`" for k in keys], f"stack(1, {names}) as ({names})")


def running_scan(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                 bucket: Column, *, seq: str | None = "seq",
                 sums: Mapping[str, Column | str] | None = None,
                 maxes: Mapping[str, Column | str] | None = None,
                 maxes_before: Mapping[str, Column | str] | None = None,
                 firsts: Mapping[str, Column | str] | None = None,
                 totals: Mapping[str, Column | str] | None = None,
                 in_place: bool = False) -> DataFrame:
    """Add running aggregates over each key's rows in ``order_by`` order.

    ``keys`` must hold no nulls and ``order_by`` must be a total order within a
    key; ``bucket`` must not decrease along that order.  Outputs:

    * ``seq``: the 1-based position of the row within its key;
    * ``sums[name]``: sum of the column over rows 1..seq, ignoring nulls (null
      while every value so far is null);
    * ``maxes[name]``: largest non-null value over rows 1..seq;
    * ``maxes_before[name]``: largest non-null value over rows before this one;
    * ``firsts[name]``: the column's value at the key's first row;
    * ``totals[name]``: sum of the column over all rows of the key.

    Rows whose bucket is null are left out.  Set ``in_place`` where ``df`` comes
    from a window over the keys and the bucket, which has shuffled it already.
    """
    keys = list(keys)
    sums, maxes = dict(sums or {}), dict(maxes or {})
    maxes_before, firsts, totals = dict(maxes_before or {}), dict(firsts or {}), dict(totals or {})
    order = [_col(c) for c in order_by]

    d = df.withColumn(_B, bucket)
    for c in [*keys, _B]:
        d = d.filter(F.col(c).isNotNull())
    d = _kept_whole(d if in_place else d.repartition(*keys, _B), [*keys, _B])
    local_w = Window.partitionBy(*keys, _B).orderBy(*order)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    local_cols = {"__rs_ln": F.row_number().over(local_w)}
    for name, c in sums.items():
        local_cols[f"__rs_ls_{name}"] = F.sum(_col(c)).over(upto)
    for name, c in maxes.items():
        local_cols[f"__rs_lm_{name}"] = F.max(_col(c)).over(upto)
    for name, c in maxes_before.items():
        local_cols[f"__rs_lb_{name}"] = F.max(_col(c)).over(before)
    for name, c in firsts.items():
        local_cols[f"__rs_lf_{name}"] = _col(c)
    local = d.withColumns(local_cols)

    ends = [F.count(F.lit(1)).alias("__rs_tn")]
    ends += [F.sum(_col(c)).alias(f"__rs_ts_{n}") for n, c in sums.items()]
    ends += [F.max(_col(c)).alias(f"__rs_tm_{n}") for n, c in maxes.items()]
    ends += [F.max(_col(c)).alias(f"__rs_tb_{n}") for n, c in maxes_before.items()]
    ends += [F.min_by(f"__rs_lf_{n}", "__rs_ln").alias(f"__rs_tf_{n}") for n in firsts]
    ends += [F.sum(_col(c)).alias(f"__rs_tt_{n}") for n, c in totals.items()]
    # Only the first values need the rows in order; other totals skip the sort.
    per_bucket = (local if firsts else d).groupBy(*keys, _B).agg(*ends)

    carry_w = Window.partitionBy(*keys).orderBy(_B)
    earlier = carry_w.rowsBetween(Window.unboundedPreceding, -1)
    whole = carry_w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry_cols = [F.coalesce(F.sum("__rs_tn").over(earlier), F.lit(0)).alias("__rs_cn")]
    carry_cols += [F.sum(f"__rs_ts_{n}").over(earlier).alias(f"__rs_cs_{n}") for n in sums]
    carry_cols += [F.max(f"__rs_tm_{n}").over(earlier).alias(f"__rs_cm_{n}") for n in maxes]
    carry_cols += [F.max(f"__rs_tb_{n}").over(earlier).alias(f"__rs_cb_{n}") for n in maxes_before]
    carry_cols += [F.first(f"__rs_tf_{n}").over(whole).alias(f"__rs_cf_{n}") for n in firsts]
    carry_cols += [F.sum(f"__rs_tt_{n}").over(whole).alias(f"__rs_ct_{n}") for n in totals]
    carry = per_bucket.select(*keys, _B, *carry_cols)

    out = local.join(carry, [*keys, _B], "inner")
    result = {}
    if seq:
        result[seq] = (F.col("__rs_cn") + F.col("__rs_ln")).cast("bigint")
    for n in sums:
        cs, ls = F.col(f"__rs_cs_{n}"), F.col(f"__rs_ls_{n}")
        result[n] = F.coalesce(cs + ls, cs, ls)
    for n in maxes:
        result[n] = F.greatest(F.col(f"__rs_cm_{n}"), F.col(f"__rs_lm_{n}"))
    for n in maxes_before:
        result[n] = F.greatest(F.col(f"__rs_cb_{n}"), F.col(f"__rs_lb_{n}"))
    for n in firsts:
        result[n] = F.col(f"__rs_cf_{n}")
    for n in totals:
        result[n] = F.col(f"__rs_ct_{n}")
    out = out.withColumns(result)
    return out.drop(*[c for c in out.columns if c.startswith("__rs_") or c == _B])
