"""Grouping spelling variants: words one edit apart, by asymmetric chunks.

Of two words, the shorter contributes two disjoint chunks, its halves, and the other its grams
of the same lengths. One edit changes only one half, so the other half is a gram of the longer
word, shifted by one place at most. Words are therefore joined on a half and then verified.

Halves that very many words share are split by the same rule: the part of the word in which the
edit must lie is halved again, and one of these halves is unchanged, too. This goes on until no
bucket is large or the edit's place is known, so no bucket's pairs get out of hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlane.session import pin

#: Words of a bucket that are compared with each other before its halves are split.
BUCKET = 32
LETTERS = r"A-Za-zÀ-ÿ"


def word_runs(docs: DataFrame, shortest: int = 7, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``run``: every run of at least ``shortest`` Latin letters, with A-Z lower-cased.

    A null text has none.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.col(text).cast("string"), F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("run")).withColumn("run", F.translate("run", upper, upper.lower()))


def _keys(rows: DataFrame) -> DataFrame:
    """Split the open part of ``length`` letters after ``head`` and before ``tail``: one half of it is unchanged."""
    half = F.expr("(length - head - tail) div 2")
    ways = F.array(F.struct((F.col("head") + half).alias("head"), F.col("tail").alias("tail")),
                   F.struct(F.col("head").alias("head"), (F.col("length") - F.col("head") - half).alias("tail")))
    split = rows.select("word", "n", "length", F.explode(ways).alias("way")).select("word", "n", "length", "way.*")
    return split.withColumn("same", F.expr("concat(left(word, head), right(word, tail))"))


def near_words(words: DataFrame, bucket: int = BUCKET) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced letter.

    ``words`` has distinct, non-null ``word`` and its count ``n``. The result has every pair
    once, as ``a``, ``a_n``, ``b``, ``b_n``; ``a`` is the shorter word or, if both are of one
    length, the smaller. Words of one letter or none have no near words.
    """
    own = F.char_length("word")
    rows = words.where(own > 1).select("word", "n", F.explode(F.array(own, own - 1)).alias("length"))
    rows = _keys(rows.where("length > 1").select("*", F.lit(0).alias("head"), F.lit(0).alias("tail")))
    key, found = ["length", "head", "tail", "same"], None
    while True:
        rows = pin(rows)
        large = rows.where("length - head - tail > 1").groupBy(key).count().where(F.col("count") > bucket).select(key)
        large = pin(large)
        last = large.isEmpty()
        small = rows if last else rows.join(large, key, "left_anti")
        a = small.where(F.char_length("word") == F.col("length")).select(*key, F.col("word").alias("a"), F.col("n").alias("a_n"))
        b = small.select(*key, F.col("word").alias("b"), F.col("n").alias("b_n"))
        near = a.join(b, key).where(((F.char_length("b") > F.col("length")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
        near = near.select("a", "a_n", "b", "b_n")
        found = near if found is None else found.unionByName(near)
        if last:
            return found.distinct()
        rows = _keys(rows.join(large, key, "left_semi"))


def group_variants(runs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """Each word with the more frequent word that it is probably a variant of.

    ``runs`` has one row per occurrence, in ``word``. Words of at least ``shortest`` letters and
    ``least`` occurrences are kept. Returns ``word``, ``form`` (its near word with the most
    occurrences, the smallest on ties, if it has ``ratio`` times as many; else null), ``root``
    (where following the forms ends, the word itself if it has none), ``n``, ``n_near`` (number
    of near words) and ``form_n``. Nulls are no words. No words give an empty result.
    """
    words = pin(runs.where(F.char_length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    pairs = near_words(words)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("n"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("n"), F.col("a").alias("word")).alias("near")))).alias("link")).select("link.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    much = -F.col("near.n") >= ratio * F.col("n")
    linked = pin(words.join(best, "word", "left").select(
        "word", F.when(much, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(much, -F.col("near.n")).alias("form_n")))
    return linked.join(_roots(linked.where("form is not null").select("word", F.col("form").alias("root")), ratio), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(steps: DataFrame, ratio: int) -> DataFrame:
    """Follow each word's ``root`` to the end, doubling the distance in every round.

    Counts grow by ``ratio`` with each step, so 64-bit counts bound the steps.
    """
    rounds, reach = 0, 1
    while ratio ** reach < 1 << 63:
        rounds, reach = rounds + 1, 2 * reach
    for _ in range(rounds):
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = steps.join(ahead, "root", "left")
        if further.where("next is not null").isEmpty():
            break
        steps = pin(further.select("word", F.coalesce("next", "root").alias("root")))
    return steps
