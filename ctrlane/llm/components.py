"""Connected components of a link table, by randomised contraction.

Every round each node picks the neighbour (or itself) that a fresh hash ranks first, and the
picked nodes take over the links. The table shrinks by a constant factor per round on
average, whatever the shape of the graph. Afterwards the picks are followed back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlane.session import pin


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a`` and ``b``, any order, repeats allowed)."""
    picks, links = [], pin(links.where("a <> b").select("a", "b").distinct())
    while not links.isEmpty():
        def rank(c: str, turn: int = len(picks)):
            return F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("id"))

        ends = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.least(rank("a"), rank("b")).alias("first")),
            F.struct(F.col("b").alias("node"), F.least(rank("a"), rank("b")).alias("first")))).alias("e"))
        pick = pin(ends.groupBy("e.node").agg(F.min("e.first").alias("first")).select("node", F.col("first.id").alias("root")))
        picks.append(pick)
        a, b = (pick.select(F.col("node").alias(c), F.col("root").alias(f"new_{c}")) for c in "ab")
        moved = links.join(a, "a").join(b, "b").where("new_a <> new_b")
        links = pin(moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct())
    if not picks:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = picks.pop()
    while picks:
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = picks.pop().join(later, "root", "left").select("node", F.coalesce("last", "root").alias("root"))
    return roots
