"""Document fingerprints by one-permutation MinHash, as column expressions.

A text's 5-word shingles are hashed once.  The top bits of a hash choose one of
128 bins and each bin keeps its smallest hash; an empty bin borrows from a bin
that a hash of both bin numbers picks, so two texts with the same empty bins
borrow alike (optimal densification).  The lowest 8 bits of each bin make up
the fingerprint.  Equal bins then estimate the Jaccard similarity, less the
share of bins that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS, BIN_SHIFT, SHINGLE = 128, 57, 5
LOW_BITS = 0xFF


def _let(value: Column, use) -> Column:
    """Compute ``value`` once and use it many times within one expression."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingle_hashes(text: Column) -> Column:
    """A hash for each run of 5 words; a shorter text is one run, one without words has none."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    runs = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))
    return _let(words, lambda w: F.when(F.size(w) >= SHINGLE, runs(w))
                .when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>")))


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, BIN_SHIFT)


def _filled(smallest: Column, bins: Column) -> Column:
    """One hash for each bin, from the smallest hashes and the bins they are in.

    An empty bin tries a few bins that hashes name; if all are empty too, it
    takes the one that ranks first by a hash.
    """
    held = lambda b: F.get(smallest, (F.array_position(bins, b) - 1).cast("int"))

    def borrowed(i):
        tries = [held(F.xxhash64(i, F.lit(k)).bitwiseAND(F.lit(BINS - 1))) for k in range(6)]
        ranked = F.transform(smallest, lambda h: F.struct(F.xxhash64(i, _bin(h)).alias("rank"), h.alias("hash")))
        return [*tries, F.array_min(ranked)["hash"]]

    every = F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint"))
    # Hashes sort as signed numbers, so the upper half of the bins comes first.
    return F.when(F.size(smallest) == BINS, F.concat(F.slice(smallest, BINS // 2 + 1, BINS // 2),
                                                     F.slice(smallest, 1, BINS // 2))) \
        .otherwise(F.transform(every, lambda i: F.coalesce(held(i), *borrowed(i))))


def fingerprint(text: Column) -> Column:
    """256 hex digits, two for each bin; the empty string for a text without words or null."""
    smallest = lambda s: F.filter(
        s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1))))
    low = lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(LOW_BITS))), 2, "0")
    packed = lambda m: _let(F.transform(m, _bin), lambda bins: F.array_join(
        F.transform(_filled(m, bins), low), ""))
    return _let(F.sort_array(shingle_hashes(text)), lambda s: F.when(F.size(s) == 0, F.lit("")).otherwise(
        _let(smallest(s), packed)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two fingerprinted texts, from 0 to 1.

    Unrelated bins agree once in 256 times; the estimate is corrected for that.
    Two empty fingerprints are alike, an empty one is like no other.
    """
    same = F.size(F.filter(F.sequence(F.lit(0), F.lit(BINS - 1)),
                           lambda i: F.substr(a, 2 * i + 1, F.lit(2)) == F.substr(b, 2 * i + 1, F.lit(2))))
    chance = 1.0 / (LOW_BITS + 1)
    estimate = (same / F.lit(float(BINS)) - chance) / (1 - chance)
    return F.when((a == "") | (b == ""), (a == b).cast("double")) \
        .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate)))
