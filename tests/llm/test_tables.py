"""Operators over whole tables: near duplicates, packing, token files, archives, components, the pipeline."""

import os
import random
import uuid
import zlib
from collections import defaultdict

import corpus_pipeline
import numpy as np
import pytest

from ctrlane.llm import packing, simhash, token_files, tokens, warc_fixity
from ctrlane.llm.components import component_roots
from ctrlane.llm.range_coder import decode_blocks, encode_blocks

WORDS = tokens.tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: groups of near copies, exact copies, empty ones, nulls and a long one."""
    draw = random.Random(5)
    texts = []
    for _ in range(40):
        words = draw.choices([f"w{i}" for i in range(5000)], k=draw.choice([3, 60, 400]))
        texts += [" ".join(words)] + [" ".join([*words[:-1], f"x{j}"]) for j in range(draw.choice([0, 0, 6]))]
    texts += [None, "", texts[0], texts[0].upper(), "long " * 9000]
    rows = [(i * 3, t, "en", "s", len(t or "")) for i, t in enumerate(texts)] + [(None, None, None, None, None), (None, "no id", None, None, None), (6, texts[2], "en", "s", 1)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


@pytest.mark.parametrize("bucket", [4096, 4])
def test_near_duplicates_equal_brute_force(docs, bucket, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    prints = sorted({r.fingerprint for r in found})
    values, group = np.array(prints, "i8").view("u8"), {p: p for p in prints}
    for i in range(len(prints)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4):
            old, new = group[prints[j]], group[prints[i]]
            group = {p: new if g == old else g for p, g in group.items()}
    first = defaultdict(list)
    for r in found:
        first[group[r.fingerprint]] += [r.doc_id] * (r.doc_id is not None)
    assert all(r.component_id == min(first[group[r.fingerprint]], default=None) for r in found)
    kept = simhash.one_of_each(docs)
    assert kept.count() == len(set(group.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_fingerprint_of_a_single_shingle():
    from xxhash import xxh64_intdigest

    assert simhash.fingerprint("One  Two") == xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    roots = {r.node: r.root for r in component_roots(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert len({roots[i] for i in range(61)}) == len({roots[i] for i in range(100, 160)}) == 1
    assert roots[0] != roots[100]


def test_packing_is_gapless_and_complete(docs):
    rows = packing.pack_documents(docs, WORDS, capacity=64, with_ids=True).collect()
    sequences, texts = defaultdict(list), defaultdict(bytes)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length and zlib.crc32(r.ids) == r.ids_crc32
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for r in sorted((r for r in rows if r.doc_id not in (None, 6)), key=lambda r: r.piece):
        assert r.start == len(texts[r.doc_id]) // 4
        texts[r.doc_id] += r.ids
    for d in docs.where("doc_id <> 6").collect():
        assert texts[d.doc_id] == tokens.encode_texts(WORDS, [d.text])[0] + bytes(4)
    least = -(-sum(r.length for r in rows) // 64)
    assert least <= len(sequences) <= 1.02 * least + 1
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("lengths", [(1, 100), (30, 40), (60, 100), (100, 100), (34, 51)])
def test_plans_use_each_piece_once(lengths):
    draw = random.Random(7)
    counts = defaultdict(int)
    for _ in range(3000):
        counts[draw.randint(*lengths)] += 1
    used = defaultdict(int)
    for n, found in packing.plan_sequences(counts, 100):
        assert sum(found) <= 100
        for length in found:
            used[length] += n
    assert used == counts


def test_range_coder_round_trip_and_checksum():
    draw = np.random.default_rng(1)
    for ids in (draw.integers(0, 65536, (5, 300)), draw.integers(0, 3, (7, 500)), np.full((2, 900), 65535), np.zeros((1, 1))):
        blocks = encode_blocks(ids.astype("u2"))
        assert (decode_blocks(blocks, ids.shape[1]) == ids).all()
    assert sum(map(len, encode_blocks(np.tile(np.arange(50), (3, 40)).astype("u2")))) < 3 * 2000
    two = (draw.random((8, 4096)) < 0.1) * 700 + 40
    assert 8 * sum(map(len, encode_blocks(two))) < 0.6 * two.size
    with pytest.raises(ValueError):
        decode_blocks([b"\0\0\0\0" + blocks[0][4:-1] + b"x"], 2)


def test_token_files_hold_every_document(spark, docs):
    path = os.path.join(spark.sparkContext.getCheckpointDir(), f"files-{uuid.uuid4()}")
    token_files.write_token_files(docs, path, WORDS, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path, with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    at, texts = 0, defaultdict(set)
    for d in docs.collect():
        texts[d.doc_id].add(tokens.encode_texts(WORDS, [d.text])[0] + (2).to_bytes(4, "little"))
    for r in rows:
        assert r.start == at and r.ids in texts[r.doc_id] and zlib.crc32(r.ids) == r.ids_crc32
        at += r.n_tokens


def test_audit_finds_exactly_the_damage(spark, monkeypatch):
    monkeypatch.setattr(warc_fixity, "RANGE", 512)
    # Made-up pages; three records of the replica are damaged on purpose.
    pages = spark.createDataFrame([(i, f"http://made-up/{i}", f"<p>{i}</p>" * (i % 9)) for i in range(500)] + [(None, None, None)], "page_id bigint, url string, html string")
    records = warc_fixity.record_hashes(warc_fixity.warc_records(pages))
    damaged = records.where("record_id is null or record_id <> 17").selectExpr(
        "file", "offset", "record_id", "length", "case when record_id in (3, 444) then 'damaged' else hash end as hash")
    found = warc_fixity.audit_replicas(records, damaged)
    assert {(r.record_id, r.status) for r in found.collect()} == {(3, "changed"), (444, "changed"), (17, "missing")}
    assert {r.status for r in warc_fixity.audit_replicas(damaged, records).collect()} == {"changed", "added"}
    assert warc_fixity.audit_replicas(records, records).count() == 0
    assert warc_fixity.audit_replicas(records.limit(0), records.limit(0)).count() == 0


def test_records_after_a_lost_one_are_sound(spark, monkeypatch):
    monkeypatch.setattr(warc_fixity, "RANGE", 512)
    # Made-up leaves of one file; the replica lacks one record and closes the gap.
    rows = [(0, 100 * i, None if i > 27 else i, 100, f"h{i % 13}") for i in range(30)]
    lost = [(f, 100 * i, r, n, h) for i, (f, _, r, n, h) in enumerate(rows[:11] + rows[12:])]
    one, other = (spark.createDataFrame(r, "file int, offset bigint, record_id int, length int, hash string") for r in (rows, lost))
    assert [tuple(r) for r in warc_fixity.audit_replicas(one, other).collect()] == [(11, 0, 1100, 100, "missing")]
    assert [tuple(r) for r in warc_fixity.audit_replicas(other, one).collect()] == [(11, 0, 1100, 100, "added")]


def test_pipeline_stages_keep_the_columns(spark, docs, sf01):
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf01)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf01).count() > 0
