"""Mixing sources to target weights by hash thresholds.

Each document has a hash. A source gives as many whole copies of itself as its target holds,
and for the rest of the target one more copy of every document whose hash is at or below the
source's threshold. The thresholds are nested: a document taken for a small budget is taken for
every larger one.

A threshold is found without sorting. Words are summed per source and hash bucket; only the
bucket in which the running sum passes the budget is summed again in finer buckets, until it
holds one hash. What reaches Spark's driver is one row per source, as many as there are weights.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrlane.session import pin

#: Bits of the hash that each round looks at, and the number of rounds that use it up.
BITS, ROUNDS = 12, 5
#: Columns that the mix adds.
ADDED = ("size", "source_size", "target", "taken")


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    words = F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return F.size(words).cast("bigint")


def source_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: int = 3) -> dict[str | None, Fraction]:
    """Share the sum of all sizes by weight, with no target above ``most`` times its source's size.

    What a capped source can't take goes to the others by weight, until none is above its cap.
    """
    targets, free, left = {}, set(sizes), Fraction(sum(sizes.values()))
    while free:
        unit = left / sum(Fraction(weights[s]) for s in free)
        full = {s for s in free if unit * Fraction(weights[s]) > most * sizes[s]}
        targets |= {s: Fraction(most * sizes[s]) for s in full} or {s: unit * Fraction(weights[s]) for s in free}
        left -= sum(targets[s] for s in full)
        free = free - full if full else set()
    return targets


def hash_thresholds(measured: DataFrame, budgets: Mapping[str | None, int]) -> dict[str | None, int]:
    """Per source, the hash up to which its documents come nearest to the budget; -1 takes none.

    ``measured`` has ``source``, ``hash`` and ``size``. Documents that share a hash are taken
    together. Each budget must be below its source's size.
    """
    spark, found = measured.sparkSession, dict.fromkeys(budgets, -1)
    open_buckets = [(s, 0, b) for s, b in budgets.items() if b > 0]
    for width in range(BITS * (ROUNDS - 1), -1, -BITS):
        if not open_buckets:
            break
        bounds = F.broadcast(spark.createDataFrame(open_buckets, "owner string, prefix bigint, budget bigint"))
        inside = measured.join(bounds, F.col("source").eqNullSafe(F.col("owner")) & (F.shiftright("hash", width + BITS) == F.col("prefix")))
        sums = inside.groupBy("source", "budget", F.shiftright("hash", width).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        upto = F.sum("size").over(Window.partitionBy("source").orderBy("bucket"))
        passed = sums.withColumn("rest", F.col("budget") - upto + F.col("size")).where(F.col("rest") < F.col("size"))
        rows = passed.groupBy("source").agg(F.min_by(F.struct("bucket", "rest", "size", "low", "high"), "bucket").alias("at"))
        open_buckets = []
        for source, at in rows.collect():
            if at.low == at.high:
                found[source] = at.low if 2 * at.rest >= at.size else at.low - 1
            else:
                open_buckets.append((source, at.bucket, at.rest))
    return found


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float], most: int = 3,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """All documents with the number of words that the mix takes of them.

    Adds ``size`` (words of the text), ``source_size`` and ``target`` (words of its source, and
    those that the mix should take of it) and ``taken`` (a multiple of ``size``, up to ``most``
    times; 0 leaves the document out). Columns of these names are replaced, all others stay.

    ``weights`` has a positive weight for every source, with None for documents without one.
    A null text has no words. Rows equal in id and text are taken alike; an empty table gives
    an empty one. The mix depends on ids and texts alone, so reruns agree.
    """
    # The lowest bits are spare, so that the rest is a positive number.
    key = F.shiftrightunsigned(F.xxhash64(F.col(doc_id).cast("string"), F.col(text).cast("string")), 64 - BITS * ROUNDS)
    own = F.col(source).cast("string")
    measured = pin(docs.select(own.alias("source"), key.alias("hash"), word_count(F.col(text)).alias("size")))
    sizes = dict(measured.groupBy("source").agg(F.sum("size")).collect())
    targets = source_targets(sizes, weights, most)
    copies = {s: int(t / sizes[s]) if sizes[s] else 0 for s, t in targets.items()}
    thresholds = hash_thresholds(measured, {s: round(t - copies[s] * sizes[s]) for s, t in targets.items()})
    plan = docs.sparkSession.createDataFrame(
        [(s, sizes[s], float(targets[s]), copies[s], thresholds[s]) for s in sizes],
        "owner string, source_size bigint, target double, copies int, upto bigint")
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ADDED])
    rows = docs.select(kept.alias("doc"), own.alias("source"), key.alias("hash"), word_count(F.col(text)).alias("size"))
    taken = F.col("size") * (F.col("copies") + (F.col("hash") <= F.col("upto")).cast("int"))
    mixed = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("owner")))
    return mixed.select("doc.*", "size", "source_size", "target", taken.alias("taken"))
