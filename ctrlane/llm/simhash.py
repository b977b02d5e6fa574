"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Two fingerprints within ``distance`` bits are found by the generalised pigeonhole principle:
with the 64 bits in m partitions and thresholds that add up to distance - m + 1, at least one
partition differs by no more than its own threshold. Correlated bits share a partition, and
dynamic programming gives each partition the threshold that makes the fewest candidates.

All fingerprints that share a partition's value form a bucket. Of a bucket only links that
hold it together leave the task, never all pairs, and buckets over ``BUCKET`` rows are dealt
out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlane.llm.components import component_roots
from ctrlane.llm.tokens import slices
from ctrlane.session import pin

BUCKET = 4096
#: Cost of comparing two fingerprints in a bucket, against that of moving one there.
COMPARISON = 0.002


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of the word shingles of a text, A-Z lower-cased; 0 for a text without words.

    A text with fewer than ``width`` words is one shingle. A bit is set if it is set in over
    half of the shingles' XXH64 values (seed 42), repeats included.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), [0, *accumulate(len(w) + 1 for w in words)]
    hashes = np.array([xxh64_intdigest(line[a:b - 1], 42) for a, b in zip(ends, ends[min(width, len(words)):])], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
               for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id`` and the 64 bits of its ``fingerprint`` as a signed integer."""

    def sign(batches) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = np.array([fingerprint(t, width) for t in b.column(1).to_pylist()], "u8")
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found.view("i8"))], ["doc_id", "fingerprint"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(sign, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of fingerprints, how often each bit is set, and how often each two are set together."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((64, 64))
        for b in batches:
            bits = np.unpackbits(b.column(0).to_numpy().view("u1").reshape(-1, 8), axis=1, bitorder="little").astype("f4")
            sums += bits.T @ bits
            yield pa.RecordBatch.from_arrays([pa.array([-1]), pa.array([float(len(bits))])], ["at", "n"])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4096)), pa.array(sums.reshape(-1))], ["at", "n"])

    rows = dict(prints.select("fingerprint").mapInArrow(count, "at bigint, n double").groupBy("at").agg(F.sum("n")).collect())
    both = np.array([rows.get(i, 0.0) for i in range(4096)]).reshape(64, 64)
    n = max(1, int(rows.get(-1, 0)))
    return n, np.diag(both) / n, both / n


def group_bits(share: np.ndarray, both: np.ndarray, m: int) -> list[list[int]]:
    """The 64 bits in ``m`` partitions of about equal width, each bit beside those it goes along with."""
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    along = np.abs(both - np.outer(share, share)) / np.outer(spread, spread)
    free, parts = list(range(64)), []
    for k in range(m, 0, -1):
        part = [free.pop(0)]
        while len(part) < (len(free) + len(part)) / k:
            part.append(free.pop(int(np.argmax(along[np.ix_(part, free)].sum(0)))))
        parts.append(sorted(part))
    return parts


def allocate(parts: list[list[int]], share: np.ndarray, n: int, distance: int) -> tuple[float, list[int]]:
    """Lowest cost and the thresholds that have it; -1 leaves a partition out."""
    costs = []
    for part in parts:
        apart = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... of the bits
        for p in share[part]:
            apart = np.convolve(apart, [1 - 2 * p * (1 - p), 2 * p * (1 - p)])
        rows = np.cumsum([comb(len(part), t) for t in range(distance + 1)])
        costs.append([0.0, *(n * rows + COMPARISON * n * n / 2 * rows * apart[0])])
    best = {0: (0.0, [])}
    for own in costs:
        new: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t, extra in enumerate(own, -1):
                new[used + t] = min(new.get(used + t, (np.inf, [])), (cost + extra, [*chosen, t]))
        best = new
    return best[distance - len(parts) + 1]


def spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links between fingerprints at most ``distance`` bits apart, as few as keep what is linked together."""
    step = max(1, (1 << 20) // len(prints))
    near = np.concatenate([(np.bitwise_count(prints[i:i + step, None] ^ prints) <= distance).sum(1) for i in range(0, len(prints), step)])
    left, links = prints[near > 1], []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            found = np.bitwise_count(left ^ one) <= distance
            if found.any():
                links += [(int(one), int(x)) for x in left[found]]
                reached += list(left[found])
                left = left[~found]
    return links


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct fingerprints within ``distance`` bits of each other."""
    n, share, both = bit_statistics(prints)
    plans = [(*allocate(parts := group_bits(share, both, m), share, n, distance), parts) for m in range(3, distance + 2)]
    _, thresholds, parts = min(plans)
    keys = []
    for i, (part, most) in enumerate(zip(parts, thresholds)):
        mask = sum(1 << b for b in part)
        flips = [sum(1 << b for b in c) for t in range(most + 1) for c in combinations(part, t)]
        signed = [int(np.array(x, "u8").view("i8")) for x in (mask, *flips)]
        value = F.col("fingerprint").bitwiseAND(F.lit(signed[0]))
        keys += [F.struct(F.lit(i).alias("part"), value.bitwiseXOR(F.lit(flip)).alias("value")) for flip in signed[1:]]
    rows = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key")).select("fingerprint", "key.*")
    large = rows.groupBy("part", "value").count().where(F.col("count") > BUCKET)
    large = pin(large.select("part", "value", F.ceil(F.col("count") / BUCKET).cast("int").alias("blocks")))
    if large.isEmpty():
        units = rows.withColumn("unit", F.lit(0).cast("bigint"))
    else:
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
        other = F.explode(F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("blocks").cast("bigint") - 1), lambda k: k != F.col("own")))
        hot = rows.join(large, ["part", "value"]).withColumn("own", own).withColumn("other", other)
        hot = hot.select("fingerprint", "part", "value", (F.least("own", "other") * F.col("blocks") + F.greatest("own", "other")).alias("unit"))
        units = rows.join(large, ["part", "value"], "left_anti").withColumn("unit", F.lit(-1).cast("bigint")).unionByName(hot)
    buckets = units.groupBy("part", "value", "unit").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)

    def link(batches) -> Iterator[pa.RecordBatch]:
        for b in batches:
            values, ends = b.column(0).flatten().to_numpy().view("u8"), np.cumsum(b.column(0).value_lengths().to_numpy())
            found = [x for prints in np.split(values, ends[:-1]) if len(prints) for x in spanning_links(prints, distance)]
            pairs = np.array(found, "u8").reshape(-1, 2).view("i8")
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return buckets.select("prints").mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; a component
    is what links reach, named by its smallest ``doc_id``. Texts that are null or have no
    words share fingerprint 0 and are linked like any other. Repeated rows stay. A null id
    names a component only if all its documents have none.
    """
    signed = pin(fingerprints(docs, width))
    alike = pin(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = component_roots(near_links(alike, distance))
    rooted = alike.join(roots, alike.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = pin(rooted.join(named, "root").select("fingerprint", "component_id", "root"))
    return signed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id", "root")


def one_of_each(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """The documents, one of each component: that with the smallest id. All columns stay.

    Rows that repeat an id count as copies. Where a component has no id at all, one of the
    documents with its root fingerprint stays.
    """
    found = near_duplicates(docs.select("doc_id", "text"), width, distance)
    keep = found.where("doc_id = component_id").select("doc_id").distinct()
    nameless = found.where("doc_id is null and component_id is null and fingerprint = root").select("fingerprint").distinct()
    named = docs.join(keep, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    without = docs.where("doc_id is null")
    if without.isEmpty():
        return named.select(docs.columns)
    prints = fingerprints(without.select(F.col("text").alias("doc_id"), "text"), width).withColumnRenamed("doc_id", "text").distinct()
    texts = prints.join(nameless, "fingerprint", "left_semi").dropDuplicates(["fingerprint"]).select(F.col("text").alias("_text"))
    rest = without.join(texts, without.text.eqNullSafe(F.col("_text")), "left_semi").dropDuplicates(["text"])
    return named.select(docs.columns).unionByName(rest)
