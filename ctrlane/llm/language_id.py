"""Which languages a text mixes, and in what proportions.

Each language is a distribution over letter trigrams, learnt from labelled texts. A document
is a bag of trigrams drawn from a mixture of these distributions; expectation-maximisation
finds the proportions. Languages join the mixture one by one, as long as each raises the
log-likelihood by more than a penalty that grows with the logarithm of the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlane.llm.tokens import free_name, slices

#: Trigrams are hashed to this many counters.
BUCKETS = 1 << 13
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_table() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def trigram_counts(text: str | None) -> np.ndarray | None:
    """Counts per bucket of the lower-cased text, all that is no letter being one space; None without letters."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letters = _letter_table()[codes]
    if not letters.any():
        return None
    codes = np.where(letters, codes, 32)
    codes = codes[np.concatenate(([True], letters[1:] | letters[:-1]))].astype("u4")
    mixed = (codes[:-2] * np.uint32(0x9E3779B1)) ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    return np.bincount((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(19), minlength=BUCKETS)


class LanguageModel:
    """Trigram probabilities per language (buckets x languages)."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts.T + 0.5
        self.chances = np.ascontiguousarray(smooth / smooth.sum(0))

    def mixture(self, counts: np.ndarray, penalty: float = 2.0, rounds: int = 30) -> dict[str, float]:
        """Language -> proportion, of the languages that the text is found to mix."""
        seen = np.flatnonzero(counts)
        n, chances = counts[seen], self.chances[seen]
        total, logs = n.sum(), n @ np.log(chances)
        chosen = [int(np.argmax(logs))]
        best, shares = logs[chosen[0]], np.ones(1)
        price = penalty * np.log(total + 1)
        while len(chosen) < len(self.languages):
            # How steeply the likelihood rises as a language enters also bounds what it can gain.
            gains = n / (chances[:, chosen] @ shares) @ chances - total
            gains[chosen] = -np.inf
            new = int(np.argmax(gains))
            if gains[new] <= price:
                break
            p, trial = chances[:, [*chosen, new]], np.append(shares * 0.9, 0.1)
            for _ in range(rounds):
                trial = trial * ((n / (p @ trial)) @ p) / total
            found = n @ np.log(p @ trial)
            if found - best <= price:
                break
            chosen, best, shares = [*chosen, new], found, trial
        return {self.languages[k]: float(s) for k, s in zip(chosen, shares)}


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from all texts with a label. What reaches the driver is one row of counters per language."""

    def count(batches) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in slices(batches):
            for label, t in zip(b.column(0).to_pylist(), b.column(1).to_pylist()):
                if (found := trigram_counts(t)) is not None:
                    sums[label] = sums.get(label, 0) + found
        for label, n in sums.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at)), pa.array(at.astype("i4")), pa.array(n[at])], ["lang", "bucket", "n"])

    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string"), F.col(text).cast("string"))
    counts = labelled.mapInArrow(count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    rows = counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("counts")).orderBy("lang").collect()
    table = np.zeros((len(rows), BUCKETS))
    for k, row in enumerate(rows):
        at, n = zip(*row.counts)
        table[k, list(at)] = n
    return LanguageModel([r.lang for r in rows], table)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` (the largest share), ``score`` (that share) and ``languages`` (all shares).

    A text that is null or has no letters gets ``und``, score 0 and no shares, as does every
    text when the model has learnt no language. Other columns and repeated rows stay. Nothing
    is shuffled.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score", "languages")]
    rows = docs.select(*kept, F.col(text).cast("string").alias(free_name(docs, "_text")))

    def predict(batches) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            found = []
            for t in b.column(len(kept)).to_pylist():
                counts = trigram_counts(t) if model.languages else None
                found.append({} if counts is None else model.mixture(counts))
            top = [max(m.items(), key=lambda x: x[1]) if m else (UNKNOWN, 0.0) for m in found]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:-1], pa.array([x for x, _ in top], pa.string()), pa.array([min(s, 1.0) for _, s in top], pa.float64()),
                 pa.array([list(m.items()) for m in found], pa.map_(pa.string(), pa.float64()))],
                [*kept, "lang_pred", "score", "languages"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return rows.mapInArrow(predict, fields + "lang_pred string, score double, languages map<string, double>")
