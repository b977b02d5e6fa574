"""Source divergence audit: which terms set a source apart from the others of its language.

Terms are counted as numbers. Python workers cut a batch of texts into terms with NumPy and pack
each into one 64-bit word (up to 8 bytes) or two (up to 16), radix-sort these and count the
runs. Longer terms go to buckets of about equal length and are sorted there as bytes. Spark
adds up the batches' counts, so texts are never shuffled.

Shares are compared as whole billionths, so that results are exact whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrlane.session import pin

#: Bytes of text that a Python worker handles at a time.
BYTES_AT_A_TIME = 1 << 23
SCALE = 1_000_000_000
#: What a byte of a term becomes; bytes that part terms become 0. Letters outside ASCII are bytes from 128 on.
TERM_BYTES = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 0 for b in range(256)], "u1")


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable ascending order of rows of 64-bit words, the first being the most significant.

    NumPy sorts 16-bit numbers stably by radix, so each word takes four passes.
    """
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in (0, 16, 32, 48):
            digit = (word >> np.uint64(shift)).astype("u2")
            if len(digit) and digit.min() != digit.max():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(keys: list[np.ndarray], group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and number of documents of each run of one term in one group, rows being sorted."""
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    first = new.copy()
    first[1:] |= doc[1:] != doc[:-1]
    starts = np.flatnonzero(new)
    return starts, np.diff(np.append(starts, len(new))), np.add.reduceat(first, starts, dtype="i8")


def count_batch(texts: pa.Array, groups: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list, np.ndarray, np.ndarray]]:
    """Terms of some texts: group, two words, bytes if long, occurrences and documents, once per bucket.

    ``groups`` must ascend. A term has no zero byte, so zeros can fill up the last word.
    """
    texts = texts.cast(pa.large_binary())
    joined = pc.binary_join(pa.LargeListArray.from_arrays([0, len(texts)], texts), pa.scalar(b"\n", pa.large_binary()))[0].as_buffer()
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    data = np.concatenate([[0], TERM_BYTES[np.frombuffer(joined, "u1")], np.zeros(17)]).astype("u1")
    inside = data != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    docs = np.searchsorted(ends, starts - 1, "right")
    at = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))

    def word(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        spare = np.uint64(8) * (8 - np.minimum(size, 8)).astype("u8")
        return at[begin].astype("u8") >> spare << spare

    for least, most in ((1, 8), (9, 16)):
        mine = np.flatnonzero((lengths >= least) & (lengths <= most))
        if len(mine):
            begin, size, doc = starts[mine], lengths[mine], docs[mine]
            words = [word(begin, size)] + ([word(begin + 8, size - 8)] if least > 8 else [])
            order = radix_order(words)
            words, doc = [w[order] for w in words], doc[order]
            runs, n, seen = _runs(words, groups[doc], doc)
            second = words[1][runs] if least > 8 else np.zeros(len(runs), "u8")
            yield groups[doc[runs]], words[0][runs], second, [None] * len(runs), n, seen
    bucket = np.ceil(np.log2(np.maximum(lengths, 1))).astype("i8")
    for size in np.unique(bucket[lengths > 16]):
        mine = np.flatnonzero((bucket == size) & (lengths > 16))
        raw = data.tobytes()
        terms = np.array([raw[a:a + n] for a, n in zip(starts[mine].tolist(), lengths[mine].tolist())], "S")
        order = np.argsort(terms, kind="stable")
        terms, doc = terms[order], docs[mine][order]
        runs, n, seen = _runs([terms], groups[doc], doc)
        none = np.zeros(len(runs), "u8")
        yield groups[doc[runs]], none, none, terms[runs].tolist(), n, seen


def _portions(batches) -> Iterator[pa.RecordBatch]:
    """Whole rows of about ``BYTES_AT_A_TIME`` bytes of text; a longer text comes alone."""
    for b in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(b.column(2)), 0).to_numpy(zero_copy_only=False).astype("i8"))
        begin = 0
        while begin < b.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + BYTES_AT_A_TIME, "right")))
            yield b.slice(begin, end - begin)
            begin = end


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term per ``lang`` and ``source``, and the number of documents with it.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls. A term is a run of ASCII
    letters and characters outside ASCII, with A-Z lower-cased. It stands in ``first`` and
    ``second`` or, if longer than 16 bytes, in ``long``.
    """

    def count(batches) -> Iterator[pa.RecordBatch]:
        for b in _portions(batches):
            lang, source = (b.column(i).dictionary_encode() for i in (0, 1))
            group = lang.indices.to_numpy().astype("i8") * len(source.dictionary) + source.indices.to_numpy()
            order = np.argsort(group, kind="stable")
            for g, first, second, long, n, seen in count_batch(b.column(2).take(pa.array(order)), group[order]):
                yield pa.RecordBatch.from_arrays(
                    [lang.dictionary.take(pa.array(g // len(source.dictionary))), source.dictionary.take(pa.array(g % len(source.dictionary))),
                     pa.array(first.view("i8")), pa.array(second.view("i8")), pa.array(long, pa.binary()), pa.array(n), pa.array(seen)],
                    ["lang", "source", "first", "second", "long", "n", "docs"])

    counted = docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, first bigint, second bigint, long binary, n bigint, docs bigint")
    return counted.groupBy("lang", "source", "first", "second", "long").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _term_text() -> Column:
    """The term that ``first``, ``second`` and ``long`` hold."""
    short = F.concat(*[F.unhex(F.lpad(F.hex(w), 16, "0")) for w in ("first", "second")]).cast("string")
    return F.coalesce(F.col("long").cast("string"), F.rtrim(short, F.lit("\0")))


def billionths(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """floor(1e9 * part / whole) in whole numbers, for part <= whole: three digits at a time, so that nothing overflows."""
    out = np.zeros(np.broadcast(part, whole).shape, "i8")
    for _ in range(3):
        digits, part = np.divmod(part * 1000, whole)
        out = out * 1000 + digits
    return out


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200,
                      lang: str = "lang", source: str = "source", text: str = "text") -> DataFrame:
    """How far each source's terms are from those of its language's other sources, and by which terms.

    A language keeps the terms that at least ``least_docs`` of its documents have. A term's share
    p in a source is 1 + floor(1e9 * (n + 1) / (N + V)), with n its occurrences there, N those of
    all kept terms and V the number of kept terms; its share q in the language is made alike. The
    divergence of p from q is floor((p - q)^2 / q).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows of part
    ``pair`` have another source as item and the sum over all kept terms as value. Rows of part
    ``term`` have the ``top`` terms that the source uses more than its language does. Ranks
    count from 1 by value descending, then by item.

    Null languages, sources and texts count as empty ones. Repeated rows are documents of their
    own. Sources without terms are compared, too. The result has a row for every two sources of a
    language; the list of these sources is therefore small enough for Spark's driver.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    term = ["lang", "first", "second", "long"]
    kept = pin(count_terms(rows).groupBy(term).agg(
        F.collect_list(F.struct("source", "n")).alias("found"), F.sum("n").alias("total"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs))
    used = kept.select("lang", F.explode("found").alias("f")).groupBy("lang", F.col("f.source").alias("source")).agg(F.sum("f.n").alias("size"))
    sizes = pin(rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(
        kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_size")), "lang", "left").fillna(0))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    languages: dict[str, list] = {}
    for r in sizes.orderBy("source").collect():
        languages.setdefault(r.lang, []).append((r.source, r.size + r.terms))

    def compare(batches) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found, names = b.column(1), np.array(b.column(0).to_pylist(), object)
            owner = np.repeat(np.arange(len(found)), pc.list_value_length(found).to_numpy())
            sources, n = found.flatten().field("source").to_pylist(), found.flatten().field("n").to_numpy()
            for name in set(names):
                places = {s: i for i, (s, _) in enumerate(languages[name])}
                mine, whole = np.flatnonzero(names == name), np.array([w for _, w in languages[name]])
                here = np.flatnonzero(names[owner] == name)
                counts = np.zeros((len(mine), len(places)), "i8")
                counts[np.searchsorted(mine, owner[here]), [places[sources[i]] for i in here]] = n[here]
                p = 1 + billionths(counts + 1, whole)
                sums = np.array([((p - p[:, [q]]) ** 2 // p[:, [q]]).sum(0) for q in range(len(places))])
                item, own = np.nonzero(~np.eye(len(places), dtype=bool))
                labels = pa.array(list(places))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(own)), labels.take(pa.array(own)), labels.take(pa.array(item)), pa.array(sums[item, own])],
                                                 ["lang", "source", "item", "value"])

    sums = kept.select("lang", "found").mapInArrow(compare, "lang string, source string, item string, value bigint")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = sizes.select("lang", "source").join(sizes.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = others.join(sums, ["lang", "source", "item"], "left").fillna(0, "value").select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))

    def share(n: str, size: str) -> Column:
        return F.expr(f"1 + ({SCALE}BD * ({n} + 1)) div ({size} + terms)")

    shares = kept.select("lang", _term_text().alias("item"), "total", F.explode("found").alias("f")).select("lang", "item", "total", "f.*").join(
        sizes, ["lang", "source"]).select("lang", "source", "item", share("n", "size").alias("p"), share("total", "lang_size").alias("q")).where("p > q")
    terms = shares.select("lang", "source", "item", F.expr("(p - q) * (p - q) div q").alias("value")).withColumn("rank", F.row_number().over(ranked)).where(
        F.col("rank") <= top)
    return pairs.unionByName(terms.select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank"))
