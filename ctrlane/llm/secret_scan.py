"""Secrets in texts: a keyword search finds where to look, anchored patterns decide.

One Aho-Corasick pass finds all keywords. Only there a kind's pattern is tried, anchored at
the keyword, so its cost follows the number of hits and not the length of the text. Tokens
that carry a checksum of their own count only if it is right.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlane.llm.tokens import free_name, slices

HEX = "0123456789abcdef"
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


class Kind(NamedTuple):
    name: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    #: The group whose length counts, and the least that it may have.
    group: int = 0
    least: int = 0
    #: The hit may lie anywhere in a run of these characters; the pattern starts with the run.
    run: str = ""
    #: Whether the match ends in the checksum of the rest.
    signed: bool = False


#: In the order in which kinds with the same start are listed.
KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
         re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    Kind("access", ("akia",), re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    Kind("hex", tuple(map("".join, product(HEX, repeat=4))), re.compile(r"[0-9a-f]+"), 0, 16, HEX),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), signed=True),
    Kind("npm", ("npm_",), re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])"), signed=True),
)


def checksum_holds(token: str) -> bool:
    """Whether the last six characters are the CRC-32, in base 62, of the 30 after the prefix."""
    body, n, digits = token[4:-6], zlib.crc32(token[4:-6].encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        digits = BASE62[digit] + digits
    return len(body) == 30 and digits == token[-6:]


@lru_cache(maxsize=1)
def _automaton():
    from ahocorasick import Automaton

    found = Automaton()
    for k, kind in enumerate(KINDS):
        for word in kind.keywords:
            found.add_word(word, (k, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str | None) -> list[tuple[int, int, int]]:
    """(start, end, kind's index) in code points, by start; matches of a kind don't overlap."""
    if not text:
        return []
    # Of all letters only this one becomes longer in lower case, which would shift what follows.
    folded, done, out = text.replace("İ", "i").lower(), [0] * len(KINDS), []
    for last, (k, length) in _automaton().iter(folded):
        start = last + 1 - length
        if start < done[k]:
            continue
        kind = KINDS[k]
        if kind.run:
            while start > done[k] and text[start - 1] in kind.run:
                start -= 1
        if match := kind.pattern.match(text, start):
            done[k] = match.end()
            if len(match[kind.group]) >= kind.least and (not kind.signed or checksum_holds(match[0])):
                out.append((start, match.end(), k))
    return sorted(out, key=lambda s: (s[0], s[2]))


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    A null or empty text has none. Rows, their order and other columns stay; nothing is shuffled.
    """
    kept = [c for c in docs.columns if c != "secrets"]
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            spans = [[{"kind": KINDS[k].name, "start": s, "end": e} for s, e, k in find_secrets(t)] for t in b.column(len(kept)).to_pylist()]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(spans, found)], [*kept, "secrets"])

    rows = docs.select(*kept, F.col(text).cast("string").alias(free_name(docs, "_text")))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema[:-1])
    return rows.mapInArrow(scan, fields + "secrets array<struct<kind: string, start: bigint, end: bigint>>")


def redact_secrets(docs: DataFrame, mark: str = "[redacted]") -> DataFrame:
    """The documents with every secret in ``text`` replaced; all rows and columns stay."""
    at = docs.columns.index("text")

    def clean(text: str | None) -> str | None:
        out, done = [], 0
        for start, end, _ in find_secrets(text):
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join([*out, text[done:]]) if out else text

    def redact(batches) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            yield b.set_column(at, b.schema.field(at), pa.array([clean(t) for t in b.column(at).to_pylist()], b.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema)
