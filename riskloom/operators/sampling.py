"""Repeatable random choices: Bernoulli draws and exact-size selections.

Every draw is a hash of (seed, purpose, key), so it does not depend on row
order, partitioning or task retries.

Exact-size selection ("choose exactly k rows at random") takes the k rows
with the smallest draw. Finding the k-th smallest draw never sorts the table
or puts it in one task: the draws are counted per bucket of the unit
interval (about sqrt(n) buckets), a running sum over that small count table
finds the bucket that holds the k-th row, and only that bucket's rows (about
sqrt(n) of them) are ordered to find the exact cut-off. The result is a
row-wise predicate with two scalars, so applying it needs no join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions import seeded_unit


@dataclass(frozen=True)
class Cutoff:
    """The k smallest (draw, key) pairs are those at or below (draw, key) here."""

    k: int
    draw: float | None
    key: str | None

    def predicate(self, draw: Column, key: Column) -> Column:
        if self.k <= 0 or self.draw is None:
            return F.lit(False)
        return (draw < F.lit(self.draw)) | ((draw == F.lit(self.draw)) & (key <= F.lit(self.key)))


def smallest_k_cutoff(df: DataFrame, draw: str, key: str, k: int, n: int | None = None) -> Cutoff:
    """The cut-off selecting the ``k`` rows with the smallest (draw, key); ``n`` is the row count if known."""
    if k <= 0:
        return Cutoff(0, None, None)
    n = df.count() if n is None else n
    if k >= n:
        top = df.agg(F.max(F.struct(F.col(draw), F.col(key))).alias("m")).first()["m"]
        return Cutoff(k, top[0], top[1])
    buckets = max(1, int(math.isqrt(n)))
    bucket = F.least(F.floor(F.col(draw) * F.lit(buckets)), F.lit(buckets - 1)).cast("long")
    counts = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_n"))
    running = counts.withColumn(
        "_upto", F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    )
    edge = running.filter(F.col("_upto") >= F.lit(k)).orderBy("_bucket").first()
    before = edge["_upto"] - edge["_n"]
    rest = k - before
    inside = (
        df.filter(bucket == F.lit(edge["_bucket"]))
        .select(draw, key)
        .orderBy(draw, key)
        .offset(rest - 1)
        .limit(1)
        .first()
    )
    return Cutoff(k, inside[0], inside[1])


def bernoulli(seed: int, purpose: str, key: str, rate: float) -> Column:
    """True for a repeatable share ``rate`` of keys, each chosen independently."""
    return seeded_unit(seed, purpose, key) < F.lit(float(rate))


def largest_remainder(total: int, sizes: dict) -> dict:
    """Split ``total`` over groups in proportion to ``sizes``: floors first, then
    one each to the largest fractional parts (ties by group order)."""
    n = sum(sizes.values())
    if n == 0:
        return {g: 0 for g in sizes}
    shares = {g: total * s / n for g, s in sizes.items()}
    out = {g: int(math.floor(v)) for g, v in shares.items()}
    missing = total - sum(out.values())
    order = sorted(sizes, key=lambda g: (-(shares[g] - out[g]), g))
    for g in order[:missing]:
        out[g] += 1
    return out
