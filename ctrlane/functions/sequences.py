"""Browsing-history operators: parse the comma-separated ``seq`` text, then
summarise each history.

Parsing is JVM-side. Summaries of a history (moments, top tokens, entropy,
vocabulary shares, hashed bag) run as Arrow UDFs whose kernels work on the flat
token buffer and its offsets: these are sorted and reduced with NumPy, never
looped per row. Long batches are taken in parts, so memory stays bounded.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pyspark import cloudpickle

# The Arrow UDFs below travel to executors with their code, so workers need
# only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: As in ``numeric``, which this module can't import.
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TOKEN = r"^\s*[+-]?[0-9]+\s*$"
#: Control characters that are no blanks, though a cast to a number drops them around it.
CONTROL = r"[\x00-\x08\x0E-\x1F\x7F]"
#: Characters that texts made only of decimal numbers, commas and spaces don't have.
NOT_PLAIN = r"[^0-9+\-.eE, ]"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def parse_tokens(seq: Column | str, delim: str = ",") -> Column:
    """Integer tokens in order; blank and malformed pieces are skipped.

    A piece is kept when, trimmed, it is an optional sign and decimal digits
    that fit 64 bits.  Null or empty text gives an empty array.
    """
    text = F.coalesce(_c(seq), F.lit(""))
    pieces = F.split(text, delim)
    # One cast of the whole array is several times faster than a check of each piece.
    checked = F.transform(pieces, lambda t: F.when(t.rlike(INTEGER_TOKEN), F.trim(t).try_cast("bigint")))
    return F.array_compact(F.when(text.rlike(CONTROL), checked).otherwise(pieces.try_cast("array<bigint>")))


def parse_series(seq: Column | str, delim: str = ",", empty_as_zero: bool = True) -> Column:
    """Finite decimal numbers in order; a null or empty result becomes ``[0.0]``."""
    text = F.coalesce(_c(seq), F.lit(""))
    pieces = F.split(text, delim)
    checked = F.transform(pieces, lambda t: F.when(F.trim(t).rlike(DECIMAL), F.trim(t).try_cast("double")))
    nums = F.when(text.rlike(NOT_PLAIN), checked).otherwise(pieces.try_cast("array<double>"))
    finite = F.filter(nums, lambda v: F.abs(v) < F.lit(float("inf")))
    if not empty_as_zero:
        return finite
    # Not written as a choice between two arrays, which would parse the text twice.
    return F.coalesce(F.nullif(finite, F.array().cast("array<double>")), F.array(F.lit(0.0)))


def keep_last(a: Column, k: int) -> Column:
    """The most recent ``min(k, n)`` items (``slice(a, -k, k)`` is wrong when k > n)."""
    n = F.size(a)
    return F.when(n > 0, F.slice(a, F.greatest(n - F.lit(k) + 1, F.lit(1)), F.lit(k))).otherwise(a)


def pad_tokens(a: Column, max_len: int = 1400, vocab: int = 100, oov: int = 100, pad: int = 101) -> list[Column]:
    """Last ``max_len`` tokens, out-of-range → ``oov``, right-padded with ``pad``."""
    kept = F.transform(keep_last(a, max_len),
                       lambda t: F.when((t >= 0) & (t < vocab), t).otherwise(F.lit(oov)).cast("int"))
    padded = F.concat(kept, F.array_repeat(F.lit(pad), F.lit(max_len) - F.size(kept)))
    return [padded.alias("tokens"), F.greatest(F.size(kept), F.lit(1)).cast("int").alias("length")]


# ---------------------------------------------------------------------------
# Batch kernels over Arrow list arrays.

def _flat(arr: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Zero-based offsets and the values they index, for a possibly sliced list array."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    offsets = arr.offsets.to_numpy().astype(np.int64)
    base = offsets[0]
    values = arr.values.slice(base, offsets[-1] - base).to_numpy(zero_copy_only=False)
    return values, offsets - base


#: Tokens that a kernel works on at a time; a longer history is taken whole.
PART = 1 << 17


def in_parts(kernel: Callable[[np.ndarray, np.ndarray], pa.Array], arr: pa.Array, part: int = PART) -> pa.Array:
    """``kernel`` over the rows of a list array, some at a time: its working arrays are many times its input."""
    values, offsets = _flat(arr)
    found, at, rows = [], 0, len(offsets) - 1
    while at < rows or not found:
        to = min(rows, max(at + 1, int(np.searchsorted(offsets, offsets[at] + part, "right")) - 1))
        found.append(kernel(values[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]))
        at = to
    return pa.concat_arrays(found)


def batch_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(token, n)``: how often each token occurs in each batch of token lists."""
    for batch in batches:
        token, n = pa.array(_flat(batch.column(0))[0], pa.int64()).value_counts().flatten()
        yield pa.record_batch({"token": token, "n": n})


def by_value(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, value and place in the row of all tokens, in that order of sorting."""
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(values)) - np.repeat(offsets[:-1], lengths)
    least = int(values.min(initial=0))
    span, wide = (int(values.max(initial=0)) - least).bit_length(), int(lengths.max(initial=0)).bit_length()
    if len(lengths).bit_length() + span + wide > 62:
        order = np.lexsort((values, row))
        return row[order], values[order], place[order]
    # Small enough to sort as one number each, which is much faster.
    keys = ((row << span | (values - least)) << wide) | place
    keys.sort()
    return keys >> (span + wide), (keys >> wide & ((1 << span) - 1)) + least, keys & ((1 << wide) - 1)


TOKEN_FEATURES = T.StructType([
    T.StructField("seq_len", T.IntegerType()), T.StructField("uniq_cnt", T.IntegerType()),
    T.StructField("uniq_ratio", T.DoubleType()), T.StructField("top1_id", T.LongType()),
    T.StructField("top1_share", T.DoubleType()), T.StructField("top2_share", T.DoubleType()),
    T.StructField("last_id", T.LongType()), T.StructField("rep_run_max", T.IntegerType()),
    T.StructField("entropy", T.DoubleType()), T.StructField("decayed_unique", T.DoubleType()),
])


def token_feature_batch(values: np.ndarray, offsets: np.ndarray, half_life: float = 10.0) -> dict:
    """Per-row token statistics for a batch given flat tokens and row offsets."""
    n_rows = len(offsets) - 1
    lengths = np.diff(offsets)
    out = {
        "seq_len": lengths.astype(np.int32),
        "uniq_cnt": np.zeros(n_rows, np.int32), "uniq_ratio": np.zeros(n_rows),
        "top1_id": np.zeros(n_rows, np.int64), "top1_share": np.zeros(n_rows),
        "top2_share": np.zeros(n_rows), "last_id": np.zeros(n_rows, np.int64),
        "rep_run_max": np.zeros(n_rows, np.int32), "entropy": np.zeros(n_rows),
        "decayed_unique": np.zeros(n_rows),
    }
    total = len(values)
    if total == 0:
        return out
    values = values.astype(np.int64)
    row = np.repeat(np.arange(n_rows), lengths)
    # Distinct (row, token) pairs with count, first and last position.
    rs, vs, ps = by_value(values, offsets)
    new = np.ones(total, bool)
    new[1:] = (rs[1:] != rs[:-1]) | (vs[1:] != vs[:-1])
    starts = np.flatnonzero(new)
    cnt = np.diff(np.append(starts, total))
    p_row = rs[starts]
    p_first, p_last = ps[starts], ps[np.append(starts[1:], total) - 1]
    uniq = np.bincount(p_row, minlength=n_rows)
    nonempty = lengths > 0
    n_f = np.where(nonempty, lengths, 1).astype(np.float64)
    out["uniq_cnt"] = uniq.astype(np.int32)
    out["uniq_ratio"] = np.where(nonempty, uniq / n_f, 0.0)
    # Top tokens: most frequent, ties to the earliest first appearance.
    full, wide = np.flatnonzero(nonempty), int(lengths.max())
    pairs = np.cumsum(uniq[full]) - uniq[full]
    weight = cnt * wide + (wide - 1 - p_first)
    top = np.maximum.reduceat(weight, pairs)
    out["top1_id"][full] = values[offsets[full] + wide - 1 - top % wide]
    out["top1_share"][full] = top // wide / lengths[full]
    weight[weight == np.repeat(top, uniq[full])] = 0
    out["top2_share"][full] = np.maximum.reduceat(weight, pairs) // wide / lengths[full]
    out["last_id"][nonempty] = values[offsets[1:][nonempty] - 1]
    # Longest run of equal neighbours.
    brk = np.ones(total, bool)
    brk[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    run_starts = np.flatnonzero(brk)
    run_len = np.diff(np.append(run_starts, total))
    run_row = row[run_starts]
    row_first_run = np.ones(len(run_starts), bool)
    row_first_run[1:] = run_row[1:] != run_row[:-1]
    seg = np.flatnonzero(row_first_run)
    out["rep_run_max"][run_row[seg]] = np.maximum.reduceat(run_len, seg).astype(np.int32)
    # Entropy of token shares and recency-decayed distinct count.
    share = cnt / lengths[p_row]
    out["entropy"] = np.bincount(p_row, weights=-share * np.log(share + 1e-12), minlength=n_rows)
    dist = lengths[p_row] - 1 - p_last
    out["decayed_unique"] = np.bincount(p_row, weights=np.power(2.0, -dist / half_life), minlength=n_rows)
    return out


def _struct(out: dict, schema: T.StructType) -> pa.StructArray:
    arrays = [pa.array(out[f.name]) for f in schema.fields]
    return pa.StructArray.from_arrays(arrays, names=[f.name for f in schema.fields])


@F.arrow_udf(TOKEN_FEATURES)
def token_features(tokens: pa.Array) -> pa.Array:
    """Length, distinct count, top tokens and shares, last token, longest run,
    entropy and recency-decayed distinct count of each token list."""
    return in_parts(lambda values, offsets: _struct(token_feature_batch(values, offsets), TOKEN_FEATURES), tokens)


#: Windows of the most recent values that a series is summarised over.
RECENT = (3, 5, 10, 20)
SERIES_FEATURES = T.StructType([
    T.StructField("seq_len", T.IntegerType()),
    *[T.StructField(f"seq_{n}", T.DoubleType()) for n in ("mean", "std", "min", "max", "last", "sum")],
    T.StructField("seq_nonzero", T.IntegerType()),
    *[T.StructField(f"seq_{n}", T.DoubleType()) for n in ("diff_mean", "diff_std", "last_diff", "slope")],
    *[T.StructField(f"seq_last{k}_{n}", T.DoubleType()) for k in RECENT for n in ("mean", "std")],
])


def series_feature_batch(values: np.ndarray, offsets: np.ndarray) -> dict:
    """Per-row series statistics for a batch given flat values and row offsets; zeros for an empty row.

    Each statistic is a sum over row segments of the flat values, so no row is visited twice.
    """
    n = np.diff(offsets)
    full = np.flatnonzero(n)
    size, begin, end = n[full], offsets[full], offsets[full + 1] - 1
    found = {f.name: np.zeros(len(n), "i4" if f.name in ("seq_len", "seq_nonzero") else float) for f in SERIES_FEATURES.fields}
    found["seq_len"][:] = n
    if not len(full):
        return found
    x = values.astype(float)

    def total(v: np.ndarray) -> np.ndarray:
        return np.add.reduceat(v, begin)

    mean, more = total(x) / size, size > 1
    off = x - np.repeat(mean, size)
    # Differences to the value before; the first of a row has none.
    steps = np.diff(x, prepend=x[0])
    steps[begin] = 0
    step_mean = total(steps) / np.maximum(size - 1, 1)
    step_off = steps - np.repeat(step_mean, size)
    step_off[begin] = 0
    place = np.arange(len(x)) - np.repeat(begin + (size - 1) / 2, size)
    width = size * (size.astype(float) ** 2 - 1) / 12
    columns = {
        "mean": mean, "std": np.sqrt(total(off ** 2) / size), "min": np.minimum.reduceat(x, begin), "max": np.maximum.reduceat(x, begin),
        "last": x[end], "sum": total(x), "nonzero": total((x != 0).astype("i4")), "diff_mean": step_mean,
        "diff_std": np.sqrt(total(step_off ** 2) / np.maximum(size - 1, 1)), "last_diff": np.where(more, x[end] - x[end - more], 0),
        "slope": total(place * off) / (width + 1e-9)}
    back = np.arange(max(RECENT))
    inside = back < size[:, None]
    recent = np.where(inside, x[np.where(inside, end[:, None] - back, 0)], 0)
    for k in RECENT:
        count = np.minimum(size, k)
        columns[f"last{k}_mean"] = m = recent[:, :k].sum(1) / count
        columns[f"last{k}_std"] = np.sqrt((np.where(inside[:, :k], recent[:, :k] - m[:, None], 0) ** 2).sum(1) / count)
    for name, column in columns.items():
        found[f"seq_{name}"][full] = column
    return found


@F.arrow_udf(SERIES_FEATURES)
def series_stats(series: pa.Array) -> pa.Array:
    """Level, spread, difference, slope and recent-window statistics of each series."""
    return in_parts(lambda values, offsets: _struct(series_feature_batch(values, offsets), SERIES_FEATURES), series)


def row_moments(x: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population std of non-empty rows, taken around each row's first value, so that equal values have std 0."""
    first = x[begin]
    off = x - np.repeat(first, size)
    shift = np.add.reduceat(off, begin) / size
    return first + shift, np.sqrt(np.add.reduceat((off - np.repeat(shift, size)) ** 2, begin) / size)


ASINH_FEATURES = T.StructType([T.StructField("asinh_len", T.IntegerType()), T.StructField("asinh_mean", T.DoubleType()),
                               T.StructField("asinh_std", T.DoubleType())])


def asinh_batch(values: np.ndarray, offsets: np.ndarray, max_len: int = 256, bound: float = 30.0) -> dict:
    """Length, mean and std per row of its last ``max_len`` values through ``asinh`` and clipping to ±bound."""
    n = np.diff(offsets)
    kept = np.minimum(n, max_len)
    recent = np.arange(len(values)) >= np.repeat(offsets[1:] - kept, n)
    found = {"asinh_len": kept.astype("i4"), "asinh_mean": np.zeros(len(n)), "asinh_std": np.zeros(len(n))}
    full = np.flatnonzero(n)
    if len(full):
        x, size = np.clip(np.arcsinh(values[recent]), -bound, bound), kept[full]
        found["asinh_mean"][full], found["asinh_std"][full] = row_moments(x, np.cumsum(size) - size, size)
    return found


@F.arrow_udf(ASINH_FEATURES)
def asinh_stats(series: pa.Array) -> pa.Array:
    """Length, mean and std of the last 256 values of each series through ``asinh`` and clipping to ±30; zeros for an empty one."""
    return in_parts(lambda values, offsets: _struct(asinh_batch(values, offsets), ASINH_FEATURES), series)


PROFILE_FEATURES = T.StructType([
    T.StructField("length", T.IntegerType()), T.StructField("sum", T.LongType()), T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()), T.StructField("min", T.LongType()), T.StructField("max", T.LongType()),
    T.StructField("is_increasing", T.BooleanType()), T.StructField("is_decreasing", T.BooleanType()),
    T.StructField("unique_ratio", T.DoubleType()), T.StructField("dup_ratio", T.DoubleType())])


def profile_batch(values: np.ndarray, offsets: np.ndarray) -> dict:
    """Per-row profile of integer tokens; an empty row has length and sum 0, false flags and nulls."""
    n = np.diff(offsets)
    full = np.flatnonzero(n)
    size, begin = n[full], offsets[full]
    found = {"length": n.astype("i4"), "sum": np.zeros(len(n), "i8"), "is_increasing": n > 0, "is_decreasing": n > 0}
    found |= {c: np.ma.masked_array(np.zeros(len(n), kind), n == 0)
              for c, kind in [("mean", "f8"), ("std", "f8"), ("min", "i8"), ("max", "i8"), ("unique_ratio", "f8"), ("dup_ratio", "f8")]}
    if not len(full):
        return found
    x = values.astype(float)
    total = np.add.reduceat(values, begin)
    for i in np.flatnonzero(np.add.reduceat(np.abs(x), begin) > 2.0 ** 62):
        total[i] = sum(values[begin[i]:begin[i] + size[i]].tolist())  # an error if it doesn't fit 64 bits
    same_row = np.ones(len(values), bool)
    same_row[begin] = False
    for name, wrong in [("is_increasing", np.less), ("is_decreasing", np.greater)]:
        breaks = np.zeros(len(values), bool)
        breaks[1:] = wrong(values[1:], values[:-1]) & same_row[1:]
        found[name][full] = ~np.logical_or.reduceat(breaks, begin)
    row, token, _ = by_value(values, offsets)
    new = np.ones(len(values), bool)
    new[1:] = (row[1:] != row[:-1]) | (token[1:] != token[:-1])
    unique = np.bincount(row[new], minlength=len(n))[full] / size
    for name, column in {"sum": total, "mean": total / size, "std": row_moments(x, begin, size)[1], "min": np.minimum.reduceat(values, begin),
                         "max": np.maximum.reduceat(values, begin), "unique_ratio": unique, "dup_ratio": 1 - unique}.items():
        found[name][full] = column
    return found


@F.arrow_udf(PROFILE_FEATURES)
def profile(tokens: pa.Array) -> pa.Array:
    """Length, sum, mean, std, min, max, monotonic flags, unique and duplicate ratios of each token list."""
    return in_parts(lambda values, offsets: _struct(profile_batch(values, offsets), PROFILE_FEATURES), tokens)


def row_profile(a: Column) -> list[Column]:
    """The fields of :func:`profile` as columns."""
    return [profile(a)[name].alias(name) for name in PROFILE_FEATURES.names]


def _list_of_rows(matrix: np.ndarray) -> pa.Array:
    n_rows, width = matrix.shape
    offsets = pa.array(np.arange(0, (n_rows + 1) * width, width, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1), pa.float64()))


def share_matrix(values: np.ndarray, offsets: np.ndarray, codes: np.ndarray, width: int) -> np.ndarray:
    """Row-wise share of tokens per code (codes -1 are not counted)."""
    n_rows = len(offsets) - 1
    lengths = np.diff(offsets)
    row = np.repeat(np.arange(n_rows), lengths)
    keep = codes >= 0
    counts = np.bincount(row[keep] * width + codes[keep], minlength=n_rows * width)
    counts = counts.reshape(n_rows, width).astype(np.float64)
    denom = np.where(lengths > 0, lengths, 1).astype(np.float64)
    return counts / denom[:, None]


def blake2b_bucket(token: int, dim: int) -> int:
    """Bucket of a token: BLAKE2b (8-byte digest) of its decimal text, big-endian, mod dim."""
    digest = hashlib.blake2b(str(int(token)).encode(), digest_size=8).digest()
    return int.from_bytes(digest, "big") % dim


def hashed_bag(dim: int = 128):
    """Arrow UDF: ``h[j]`` = share of the row's tokens whose bucket is ``j``."""

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def _bag(tokens: pa.Array) -> pa.Array:
        return in_parts(shares, tokens)

    def shares(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        found = pa.array(values, pa.int64()).dictionary_encode()
        buckets = np.array([blake2b_bucket(t, dim) for t in found.dictionary.to_pylist()], dtype=np.int64)
        codes = buckets[found.indices.to_numpy()]
        return _list_of_rows(share_matrix(values, offsets, codes, dim))

    return _bag


def vocab_ratios(vocab: list[int]):
    """Arrow UDF: element ``r`` = share of the row's tokens equal to ``vocab[r]``."""
    vocab_arr = np.asarray(vocab, dtype=np.int64)
    order = np.argsort(vocab_arr)
    sorted_vocab = vocab_arr[order]
    width = len(vocab)

    @F.arrow_udf(T.ArrayType(T.DoubleType()))
    def _ratios(tokens: pa.Array) -> pa.Array:
        return in_parts(shares, tokens)

    def shares(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        values = values.astype(np.int64)
        if width == 0:
            return _list_of_rows(np.zeros((len(offsets) - 1, 0)))
        idx = np.searchsorted(sorted_vocab, values)
        idx_c = np.minimum(idx, width - 1)
        hit = sorted_vocab[idx_c] == values
        codes = np.where(hit, order[idx_c], -1)
        return _list_of_rows(share_matrix(values, offsets, codes, width))

    return _ratios
