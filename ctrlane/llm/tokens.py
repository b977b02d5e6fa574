"""Token ids and token counts of whole texts.

``WordEncoder`` gives the ids of the ``tokenizers`` library. Where a tokenizer cuts its
text at white space before it merges anything, a text's ids are the ids of its words in a
row, so each distinct word is encoded once and remembered. Other tokenizers encode whole
texts.

``spliced_ids`` encodes a huge text in overlapping chunks. Merges never cross the borders of
pre-tokens, and where a pre-token starts depends only on the text after the previous border.
A border that both chunks see inside their overlap is therefore a border of the whole text:
the left chunk's ids up to it and the right chunk's ids from it on are those of the whole
text. Without such a border the overlap is doubled.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that one Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 600_000
#: Rows that are turned into Python strings at a time.
ROWS_AT_A_TIME = 256


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        self.by_word = self._cuts_at_space()
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        if self.by_word:
            self.letters = self._latin_letters()
            self.latin = re.compile(f"([{''.join(map(chr, self.letters))}]+)([.,]*)")

    def _cuts_at_space(self) -> bool:
        """Whether it lower-cases, drops white space and parts letters from punctuation."""
        t = self.tokenizer
        if t.normalizer is None or t.pre_tokenizer is None:
            return False
        text = t.normalizer.normalize_str("Ab., cD\nef")
        return [p for p, _ in t.pre_tokenizer.pre_tokenize_str(text)] == ["ab", ".,", "cd", "ef"]

    def _latin_letters(self) -> dict[int, str]:
        """Latin letters that stay one letter each -> how the tokenizer writes them.

        Letters below U+0250 never combine with each other, so a word made of them is one
        pre-token: the letters' forms in a row.
        """
        t, forms = self.tokenizer, {}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            pieces = t.pre_tokenizer.pre_tokenize_str(t.normalizer.normalize_str(f"a{letter}a"))
            if len(pieces) == 1:
                forms[ord(letter)] = pieces[0][0][1:-1]
        return forms

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(e.ids, "<u4").tobytes() for e in found]
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.pieces = {}, {}
        self._learn(set().union(*words).difference(self.known))
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, words: Iterable[str]) -> None:
        rest, match, pieces = [], self.latin.fullmatch, self.pieces
        for word in words:
            if found := match(word):
                letters, marks = found.groups()
                letters = letters.translate(self.letters)
                ids = pieces.get(letters) or self._merge(letters)
                self.known[word] = ids + (pieces.get(marks) or self._merge(marks)) if marks else ids
            else:
                rest.append(word)
        for word, e in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[word] = np.array(e.ids, "<u4").tobytes()

    def _merge(self, piece: str) -> bytes:
        """Ids of one pre-token."""
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(piece)])
        self.pieces[piece] = ids
        return ids


def _word_starts(encoding, shift: int) -> dict[int, int]:
    """Text position of each pre-token's start -> index of its first id."""
    starts, last = {}, None
    for i, (word, (begin, _)) in enumerate(zip(encoding.word_ids, encoding.offsets)):
        if word != last:
            starts[begin + shift] = i
            last = word
    return starts


def spliced_ids(tokenizer, text: str, chunk: int = 50_000, overlap: int = 500) -> Iterator[np.ndarray]:
    """Ids of a text in pieces, encoding at most ``chunk`` characters plus the overlap at once."""
    left = tokenizer.encode(text[:chunk], add_special_tokens=False)
    shift, end, first = 0, min(chunk, len(text)), 0
    while end < len(text):
        starts, wide = _word_starts(left, shift), overlap
        last = max(starts, default=-1)
        while True:
            begin = max(shift, end - wide)
            upto = min(len(text), end + chunk)
            right = tokenizer.encode(text[begin:upto], add_special_tokens=False)
            common = [p for p in _word_starts(right, begin).keys() & starts.keys() if begin < p < last and starts[p] >= first]
            if common or begin == shift:
                break
            wide *= 2
        if common:
            border = max(common)
            yield np.array(left.ids[first:starts[border]], "<u4")
            first = _word_starts(right, begin)[border]
        left, shift, end = right, begin, upto  # without a border, right holds all of left's text
    yield np.array(left.ids[first:], "<u4")


def encode_texts(path: str, texts: list[str | None], huge: int = 50_000) -> list[bytes]:
    """Ids of each text (null: none), as little-endian unsigned 32-bit integers."""
    texts = [t or "" for t in texts]
    out = word_encoder(path).encode([t if len(t) <= huge else "" for t in texts])
    for i, t in enumerate(texts):
        if len(t) > huge:
            out[i] = b"".join(ids.tobytes() for ids in spliced_ids(load_tokenizer(path), t, huge))
    return out


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until ``docs`` has no such column."""
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return name


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that long texts don't fill a worker's memory."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_A_TIME):
            yield batch.slice(i, ROWS_AT_A_TIME)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, text: str = "text",
                 huge: int = 50_000) -> DataFrame:
    """One row per document: ``doc_id``, UTF-8 bytes, tokens, and whether they pass ``limit``.

    A null or empty text has no bytes and no tokens. Repeated rows and null ids stay as they
    are; other columns are ignored. Nothing is shuffled.
    """

    def count(batches):
        for b in slices(batches):
            texts = b.column(1).to_pylist()
            n = np.array([len(ids) // 4 for ids in encode_texts(tokenizer, texts, huge)], "i8")
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array([len((t or "").encode()) for t in texts], pa.int64()), pa.array(n), pa.array(n > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    rows = docs.select("doc_id", F.col(text).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
