"""Jobs over a folder of corpus tables: ``documents``, ``benchmark`` and ``pages``.

Each applies one operator of this package to a whole table and returns what it found per row.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.llm import (chat_format, decontamination, language_id, mixing, packing, quality_rules, secret_scan, simhash,
                         source_divergence, token_files, tokens)
from ctrlane.session import ensure_checkpoint_dir
from ctrlane.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learnt from two thirds of the labelled ones.

    ``held_out`` marks the documents whose labels the model has not seen.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 2,048 tokens."""
    return tokens.count_tokens(read_table(spark, data_dir, "documents"), tokens.tokenizer_file(TOKENIZER))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping.

    Documents of fewer than ten words, or with over a fifth of their words in repeated
    five-word windows, are never kept.
    """
    found = quality_rules.apply_quality_rules(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, with id 2 after each, and read the files back."""
    path = os.path.join(ensure_checkpoint_dir(spark), f"token-files-{uuid.uuid4()}")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokens.tokenizer_file(TOKENIZER), end_id=2)
    return token_files.read_token_files(spark, path)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document, with id 0 at its end, in sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokens.tokenizer_file(TOKENIZER))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind, a digest of the plain kinds' spans, and all spans."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(plain), 256).alias("base_sha256"), joined("secrets").alias("spans"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what reading the result back gives."""
    read = chat_format.read_chats(chat_format.format_chats(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("bigint").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("bigint").alias("formatted_chars"), "valid")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain at least 0.8 of a benchmark item's five-word shingles, one row per pair."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("benchmark_items").alias("found")).select("doc_id", "found.*")


def source_term_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their terms, and which terms set a source apart."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents, with weights 5, 2 and 1 in turn over the sources in name order, those without a source last."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    names = sorted((r.source for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s))
    mixed = mixing.mix_sources(docs, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
