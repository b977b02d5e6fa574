"""Benchmark items that are contained in documents.

Containment is the share of an item's distinct word shingles that the document has. An item
is known by its MinHash sketch: the shingles that a hash ranks lowest. A random shingle of
the sketch is in the document with the containment as its probability, however long the
document is. Items are partitioned by size, and a partition's sketches are so long that a
document which lacks all of a sketch can't reach the threshold: no item is missed. Documents
with a sketched shingle are then checked for exact containment.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlane.llm.tokens import slices

WORD = re.compile(r"\w+")
#: Characters of items that are sent to the executors at a time.
BLOCK_CHARS = 50_000_000


def shingles(words: list, width: int) -> set[tuple]:
    """Distinct runs of ``width`` words; fewer words are one run."""
    return set(zip(*(words[i:] for i in range(min(width, len(words)))))) if words else set()


class ItemIndex:
    """Sketches and shingles of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str | None]], width: int, threshold: float):
        from xxhash import xxh64_intdigest

        self.width, self.threshold = width, threshold
        self.words: dict[str, int] = {}
        self.items: list[tuple[int, set[tuple]]] = []
        self.sketched: dict[tuple, list[int]] = {}
        for item_id, text in items:
            found = shingles([self.words.setdefault(w, len(self.words)) for w in WORD.findall((text or "").lower())], width)
            if not found:
                continue
            largest = 1 << (len(found) - 1).bit_length()  # of the partition that holds items of this size
            length = min(len(found), math.floor((1 - threshold) * largest + 1e-9) + 1)
            for s in sorted(found, key=lambda s: (xxh64_intdigest(np.array(s, "<i4").tobytes()), s))[:length]:
                self.sketched.setdefault(s, []).append(len(self.items))
            self.items.append((item_id, found))
        self.short = any(len(s) < width for s in self.sketched)
        self.keys = np.unique(self._mix(np.array([s for s in self.sketched if len(s) == width], "i8").reshape(-1, width)))

    @staticmethod
    def _mix(rows: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each row of word numbers."""
        out = np.zeros(len(rows), "u8")
        for column in rows.T:
            out = (out ^ column.astype("u8")) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out

    def search(self, text: str | None) -> list[tuple[int, float]]:
        """(item, containment) of the items that a text contains."""
        words = WORD.findall((text or "").lower())
        ids = np.fromiter(map(self.words.get, words, repeat(-1)), "i8", len(words))
        if len(words) < self.width:
            own = shingles(ids.tolist(), self.width) if self.short else set()
        else:
            rows = np.lib.stride_tricks.sliding_window_view(ids, self.width)
            rows = rows[(np.convolve(ids < 0, np.ones(self.width, "i8"), "valid") == 0)]
            if not len(rows) or not len(self.keys):
                return []
            mixed = self._mix(rows)
            if not (self.keys[np.minimum(np.searchsorted(self.keys, mixed), len(self.keys) - 1)] == mixed).any():
                return []
            own = set(map(tuple, rows.tolist()))
        candidates = {i for s in own & self.sketched.keys() for i in self.sketched[s]}
        found = [(self.items[i][0], len(own & self.items[i][1]) / len(self.items[i][1])) for i in sorted(candidates)]
        return [(item, share) for item, share in found if share >= self.threshold - 1e-9]


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str | None]]]:
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Add ``benchmark_items``: an array of ``item_id`` and ``containment`` per document.

    Words are runs of letters, digits and ``_``, in lower case. A text of fewer than ``width``
    words is one shingle, so a short item is found only in a document that says nothing else.
    Items and texts that are null or have no words match nothing. Rows and other columns stay.
    The benchmark is searched in blocks of bounded size, each in one pass over the documents.
    """
    kept = [c for c in docs.columns if c != "benchmark_items"]
    kind = benchmark.schema["item_id"].dataType.simpleString()
    out = docs.select(*kept, F.expr(f"cast(array() as array<struct<item_id: {kind}, containment: double>>)").alias("benchmark_items"))
    text = kept.index("text")
    for block in _blocks(benchmark):
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, width, threshold))

        def search(batches, index=index) -> Iterator[pa.RecordBatch]:
            for b in slices(batches):
                found = [[{"item_id": i, "containment": c} for i, c in index.value.search(t)] for t in b.column(text).to_pylist()]
                found = [old + new for old, new in zip(b.column(len(kept)).to_pylist(), found)]
                yield b.set_column(len(kept), b.schema.field(len(kept)), pa.array(found, b.schema.field(len(kept)).type))

        out = out.mapInArrow(search, out.schema)
    return out
