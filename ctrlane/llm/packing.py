"""Packing token pieces of documents into training sequences of a fixed capacity.

Linear grouping: the large lengths are cut into groups of equal cardinality and rounded up to
each group's largest. For these few sizes, configurations that fill a sequence best are found
by dynamic programming and used as often as the groups last. Actual documents then take the
rounded places, and the small ones go best-fit into the room that is left.

The plan needs only how many pieces have each length: at most ``capacity`` numbers, whatever
the size of the corpus. It says for the r-th piece of each length where that piece goes, so
the pieces themselves are numbered and placed in parallel.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrlane.llm.tokens import encode_texts, slices
from ctrlane.session import pin

#: Rounded sizes among the large lengths.
GROUPS = 256
#: What counts as small, as a part of the capacity; the plan with the fewest sequences is taken.
SMALL_PARTS = (2, 4, 8)


def equal_groups(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths in descending order as [length, pieces] runs, cut into groups of equal cardinality."""
    size = max(1, -(-sum(counts.values()) // groups))
    out, room = [[]], size
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            take = min(n, room)
            out[-1].append([length, take])
            n, room = n - take, room - take
            if not room:
                out.append([])
                room = size
    return [g for g in out if g]


def best_configuration(sizes: list[int], left: list[int], capacity: int) -> Counter:
    """The largest size that is left, with the others that fill its sequence best: group -> times."""
    first = next(g for g, n in enumerate(left) if n)
    room = capacity - sizes[first]
    came_by = np.full(room + 1, -1)
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    for g, size in enumerate(sizes):
        for _ in range(min(left[g] - (g == first), room // size)):
            new = reached[:-size] & ~reached[size:]
            if not new.any():
                break
            came_by[size:][new] = g
            reached[size:] |= new
        if reached[room]:
            break
    fill, found = int(np.flatnonzero(reached)[-1]), Counter([first])
    while fill:
        found[int(came_by[fill])] += 1
        fill -= sizes[came_by[fill]]
    return found


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """(number of sequences, the lengths in each), covering ``counts`` (length -> pieces)."""
    plans = [grouped_plan(counts, capacity, capacity // part, GROUPS) for part in SMALL_PARTS]
    return min(plans, key=lambda plan: sum(n for n, _ in plan))


def grouped_plan(counts: dict[int, int], capacity: int, small: int, groups: int) -> list[tuple[int, tuple[int, ...]]]:
    """Linear grouping of the lengths over ``small``, then best fit for the others."""
    packed: list[tuple[int, tuple[int, ...]]] = []
    runs = equal_groups({k: n for k, n in counts.items() if k > small and n}, groups)
    sizes, left = [g[0][0] for g in runs], [sum(n for _, n in g) for g in runs]
    while any(left):
        config = best_configuration(sizes, left, capacity)
        times = min(left[g] // n for g, n in config.items())
        for g, n in config.items():
            left[g] -= n * times
        places = [_take(runs[g], times) for g, n in config.items() for _ in range(n)]
        while times:
            alike = min(place[0][1] for place in places)
            packed.append((alike, tuple(place[0][0] for place in places)))
            times -= alike
            for place in places:
                place[0][1] -= alike
                if not place[0][1]:
                    place.pop(0)
    return _best_fit(packed, {k: n for k, n in counts.items() if 0 < k <= small and n}, capacity)


def _take(runs: list[list[int]], n: int) -> list[list[int]]:
    """Remove the first ``n`` pieces of ``runs`` and return them as runs."""
    out = []
    while n:
        length, there = runs[0]
        take = min(n, there)
        out.append([length, take])
        n -= take
        runs[0][1] -= take
        if not runs[0][1]:
            runs.pop(0)
    return out


def _best_fit(packed: list[tuple[int, tuple[int, ...]]], counts: dict[int, int],
              capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Put each piece, longest first, where the least room is left; alike sequences move together."""
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = defaultdict(list)
    for n, lengths in packed:
        by_room[capacity - sum(lengths)].append((n, lengths))
    rooms = sorted(by_room)
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                by_room[capacity].append((-(-n * length // capacity), ()))
                rooms.append(capacity)
            room = rooms[at]
            there, lengths = by_room[room].pop()
            take = min(n, there)
            if there > take:
                by_room[room].append((there - take, lengths))
            if not by_room[room]:
                rooms.pop(at)
            if not by_room[room - length]:
                insort(rooms, room - length)
            by_room[room - length].append((take, lengths + (length,)))
            n -= take
    return [x for room in sorted(by_room) for x in by_room[room] if x[1]]


def places(plan: list[tuple[int, tuple[int, ...]]]) -> dict[int, np.ndarray]:
    """Per length, in the order of its pieces: first piece, its sequence, its offset there."""
    found, used, sequence = defaultdict(list), Counter(), 0
    for n, lengths in plan:
        offset = 0
        for length in lengths:
            found[length].append((used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return {length: np.array(rows, "i8").T for length, rows in found.items()}


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int | None, ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids, numbered per task and length (``part``, ``nth``)."""
    end = b"" if end_id is None else end_id.to_bytes(4, "little")
    step = 4 * capacity

    def cut(batches):
        seen, part = Counter(), TaskContext.get().partitionId()
        for b in slices(batches):
            rows = []
            for i, text in enumerate(encode_texts(tokenizer, b.column(1).to_pylist())):
                text += end
                for k, at in enumerate(range(0, len(text), step)):
                    piece = text[at:at + step]
                    n = len(piece) // 4
                    rows.append((i, k, at // 4, n, zlib.crc32(piece), part, seen[n], piece if ids else None))
                    seen[n] += 1
            i, *columns = zip(*rows) if rows else [()] * 8
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [b.column(0).take(pa.array(i, pa.int32())), *map(pa.array, columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                "part int, nth bigint, ids binary")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int | None = 0,
                   with_ids: bool = False) -> DataFrame:
    """One row per piece: which sequence it goes to and where in it.

    A document is its text's ids (null text: none) and then ``end_id``. Only documents longer
    than ``capacity`` are cut. Sequences are filled from offset 0 without gaps. ``with_ids``
    adds each piece's ids as little-endian unsigned 32-bit integers. Repeated rows and null
    ids are packed like any other row; an empty table gives an empty result. Without an end
    id, a document without tokens has no piece.
    """
    pieces = pin(cut_pieces(docs, tokenizer, capacity, end_id, with_ids))
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    by_length = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    where = places(plan_sequences(by_length, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = counts.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    ranked = pieces.join(first, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("nth")).alias("rank"),
        *["ids"] * with_ids)

    def place(batches):
        for b in batches:
            lengths, ranks = b.column(3).to_numpy(), b.column(5).to_numpy()
            sequence, offset = np.empty(len(ranks), "i8"), np.empty(len(ranks), "i8")
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                starts, sequences, offsets = where[int(length)]
                at = np.searchsorted(starts, ranks[rows], "right") - 1
                sequence[rows] = sequences[at] + ranks[rows] - starts[at]
                offset[rows] = offsets[at]
            yield pa.RecordBatch.from_arrays(
                [*b.columns[:5], pa.array(sequence), pa.array(offset), *b.columns[6:]],
                [*b.schema.names[:5], "sequence_id", "offset", *b.schema.names[6:]])

    kind = ranked.schema["doc_id"].dataType.simpleString()
    return ranked.mapInArrow(place, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, "
                                    "sequence_id bigint, offset bigint" + ", ids binary" * with_ids)
