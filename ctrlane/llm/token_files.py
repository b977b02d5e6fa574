"""Token files: the ids of a corpus in document order, compressed in independent blocks.

The files are Parquet, so that any store Spark writes to can hold them and a lost task leaves
nothing behind. A row holds whole documents: their ids end to end, cut into range-coded
blocks (see ``range_coder``), each with its own checksum and models. ``shard`` and ``start``
give a row's place: rows of lower shards come first, and ``start`` counts the ids before the
row in its shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ctrlane.llm.range_coder import BLOCK, decode_blocks, encode_blocks
from ctrlane.llm.tokens import encode_texts, slices

#: A row is closed once it has this many blocks; this many blocks are coded together.
ROW_BLOCKS, TOGETHER = 16, 2048


def _blocks(ids: bytes) -> np.ndarray:
    """Ids as rows of one block each, the last one filled up with zeros."""
    values = np.frombuffer(ids, "<u4")
    if len(values) and values.max() >= 1 << 16:
        raise ValueError("token files hold ids under 65,536")
    out = np.zeros((-(-len(values) // BLOCK), BLOCK), "u2")
    out.reshape(-1)[:len(values)] = values
    return out


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None) -> None:
    """Write the ids of every document, in ascending ``doc_id`` order, to a new folder.

    A null text has no ids of its own; ``end_id`` follows every document. Null ids come first.
    Rows that repeat an id stay side by side, each a document of its own.
    """
    end = b"" if end_id is None else end_id.to_bytes(4, "little")

    def encode(batches) -> Iterator[pa.RecordBatch]:
        shard, start, rows, doc_ids, lengths, ids = TaskContext.get().partitionId(), 0, [], [], [], []

        def close() -> None:
            nonlocal start, doc_ids, lengths, ids
            rows.append((shard, start, doc_ids, lengths, _blocks(b"".join(ids))))
            start += sum(lengths)
            doc_ids, lengths, ids = [], [], []

        def coded() -> pa.RecordBatch:
            found = iter(encode_blocks(np.concatenate([r[4] for r in rows])))
            columns = list(zip(*((*r[:4], [next(found) for _ in r[4]]) for r in rows)))
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for b in slices(batches):
            schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(b.schema.field(0).type)),
                                ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])
            for doc_id, text in zip(b.column(0).to_pylist(), encode_texts(tokenizer, b.column(1).to_pylist())):
                doc_ids.append(doc_id)
                ids.append(text + end)
                lengths.append(len(ids[-1]) // 4)
                if sum(lengths) >= ROW_BLOCKS * BLOCK:
                    close()
                    if sum(len(r[4]) for r in rows) >= TOGETHER:
                        yield coded()
        if doc_ids:
            close()
        if rows:
            yield coded()

    ordered = (docs.select("doc_id", F.col("text").cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    kind = ordered.schema["doc_id"].dataType.simpleString()
    ordered.mapInArrow(encode, f"shard int, start bigint, doc_ids array<{kind}>, lengths array<bigint>, blocks array<binary>"
                       ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files: its place in the corpus, its length and checksum.

    ``start`` counts the ids of all documents before it. ``with_ids`` adds the ids as
    little-endian unsigned 32-bit integers. A damaged block raises an error.
    """
    stored = spark.read.parquet(path)
    kind = stored.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches) -> Iterator[pa.RecordBatch]:
        names = ["shard", "doc_id", "start", "n_tokens", "ids_crc32", *["ids"] * with_ids]
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                rows.append(batch.slice(i, 1).to_pylist()[0])
                if i + 1 < batch.num_rows and sum(len(r["blocks"]) for r in rows) < TOGETHER:
                    continue
                blocks, out = [b for r in rows for b in r["blocks"]], []
                ids, at = decode_blocks(blocks, BLOCK).astype("<u4") if blocks else np.zeros((0, BLOCK), "<u4"), 0
                for r in rows:
                    flat, begin = ids[at:at + len(r["blocks"])].reshape(-1), 0
                    at += len(r["blocks"])
                    for doc_id, n in zip(r["doc_ids"], r["lengths"]):
                        own = flat[begin:begin + n].tobytes()
                        out.append((r["shard"], doc_id, r["start"] + begin, n, zlib.crc32(own), own)[:len(names)])
                        begin += n
                kinds = [pa.int32(), batch.schema.field("doc_ids").type.value_type, pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                rows = []

    in_row = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
    shards = stored.groupBy("shard").agg(F.sum(in_row).alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    documents = stored.mapInArrow(decode, f"shard int, doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
                                          + ", ids binary" * with_ids)
    # One row per task of the writing job: small at any size, and a shuffle would decode in vain.
    return documents.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids)
