"""Fixity of web archives: finding what differs between two replicas from hash trees.

Pages are stored as WARC records, each at an offset of its file. The leaves of a file's tree
are the hashes of its records; the next level hashes the leaves of each range of offsets in
their order, and every level above hashes ``FANOUT`` neighbours, up to one root. Replicas are
compared from the roots down, and only under nodes that differ, so the records of sound
files are never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrlane.session import pin

#: Bytes of the ranges above the records, and children of each node above these.
RANGE, FANOUT = 1 << 18, 16


def warc_records(pages: DataFrame, records_per_file: int = 10_000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """WARC response records of ``pages`` (page_id, url, html): ``file``, ``offset``, ``record_id``, ``record``.

    Pages are dealt over at least 64 files of about ``records_per_file`` records, in the order
    of their ids. Null fields are empty. Rows that repeat a page are records of their own. ``date``
    is when the pages were fetched, as they don't say it themselves.
    """
    files = max(64, pages.count() // records_per_file)
    url, body = (F.coalesce(F.col(c), F.lit("")) for c in ("url", "html"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), body)
    uuid = F.regexp_replace(F.md5(F.concat_ws("\n", F.col("page_id").cast("string"), url, body)), "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"), uuid, F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: application/http\r\nContent-Length: "),
                      F.octet_length(http).cast("string"), F.lit("\r\n\r\n"), http, F.lit("\r\n\r\n"))
    rows = pages.select(F.pmod(F.xxhash64("page_id", "url", "html"), F.lit(files)).cast("int").alias("file"), F.col("page_id").alias("record_id"), record.alias("record"))
    before = Window.partitionBy("file").orderBy("record_id", F.xxhash64("record")).rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)).alias("offset"), "record_id", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves: ``file``, ``offset``, ``record_id``, ``length`` and ``hash``, kept in the checkpoint folder."""
    return pin(records.select("file", "offset", "record_id", F.octet_length("record").alias("length"), F.sha2("record", 256).alias("hash")))


def hash_tree(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """Levels above the leaves, lowest first: ``file``, ``node`` and ``hash``."""

    def ordered(place: Column) -> Column:
        children = F.array_sort(F.collect_list(F.struct(place.alias("place"), F.col("hash"))))
        return F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(":", c["place"], c["hash"])), ","), 256).alias("hash")

    tree = [pin(leaves.groupBy("file", F.floor(F.col("offset") / RANGE).alias("node")).agg(ordered(F.col("offset"))))]
    for _ in range(levels - 1):
        tree.append(pin(tree[-1].groupBy("file", F.floor(F.col("node") / FANOUT).alias("up")).agg(ordered(F.col("node"))).withColumnRenamed("up", "node")))
    return tree


def _differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose hash differs or that one side lacks."""
    both = one.withColumnRenamed("hash", "hash_a").join(other.withColumnRenamed("hash", "hash_b"), keys, "full")
    return both.where(~F.col("hash_a").eqNullSafe(F.col("hash_b")))


def _matched(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    """Records ``a`` and ``b`` of two replicas, those of equal keys side by side in the order of their offsets."""
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy("offset"))
    a, b = (side.select(F.struct(*keys, nth.alias("nth")).alias(f"key_{k}"), F.struct("file", "record_id", "offset", "length", "hash").alias(k))
            for k, side in (("a", one), ("b", other)))
    # Compared as text, in which a null id has a place of its own.
    return a.join(b, F.to_json("key_a") == F.to_json("key_b"), "full").select("a", "b")


def audit_replicas(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records in which two replicas (see :func:`record_hashes`) differ.

    ``status`` is ``changed``, ``missing`` (the other replica lacks it) or ``added``. Under ranges
    that differ, records are matched by id and hash in their order, so records that only moved,
    because one before them was lost or grew, are no differences. ``offset`` and ``length`` are
    those of the first replica, if it has the record. Replicas that agree give an empty table,
    as do two empty ones.
    """
    end = max(r[0] or 0 for r in one.select("offset").union(other.select("offset")).agg(F.max("offset")).collect())
    levels = 1
    while end // RANGE // FANOUT ** (levels - 1):
        levels += 1
    trees = [hash_tree(leaves, levels) for leaves in (one, other)]
    found = _differing(trees[0][-1], trees[1][-1], ["file", "node"]).select("file", "node")
    for a, b in reversed(list(zip(trees[0][:-1], trees[1][:-1]))):
        parents = pin(found.withColumnRenamed("node", "up"))
        below = [t.withColumn("up", F.floor(F.col("node") / FANOUT)).join(parents, ["file", "up"], "left_semi").drop("up") for t in (a, b)]
        found = _differing(*below, ["file", "node"]).select("file", "node")
    ranges = pin(found)
    leaves = [side.withColumn("node", F.floor(F.col("offset") / RANGE)).join(ranges, ["file", "node"], "left_semi").drop("node") for side in (one, other)]
    same, rest = _matched(*leaves, ["file", "record_id", "hash"]), []
    for side, other_side in (("a", "b"), ("b", "a")):
        rest.append(same.where(F.col(other_side).isNull()).select(f"{side}.*"))
    status = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "added").otherwise("changed")
    own = F.coalesce("a", "b")
    return _matched(*rest, ["file", "record_id"]).select(
        own["record_id"].alias("record_id"), own["file"].alias("file"), own["offset"].alias("offset"), own["length"].alias("length"), status.alias("status"))
