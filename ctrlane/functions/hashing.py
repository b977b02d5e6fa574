"""Portable salted hashes.

``hash32(x, salt)`` is the first 8 hex digits of MD5 of the UTF-8 text
``salt || x`` read as an unsigned 32-bit integer.  Spark and DuckDB compute
it identically, so samples, folds and pools can be checked in SQL and stay
stable across runs, clusters and table layouts.  Rank by ``(hash, key)`` to
break the rare 32-bit collisions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def hash32(x: Column | str, salt: str = "") -> Column:
    col = F.col(x) if isinstance(x, str) else x
    text = F.concat(F.lit(salt), col.cast("string")) if salt else col.cast("string")
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_hash(x: Column | str, salt: str = "") -> Column:
    """``hash32 / 2**32``: a uniform number in [0, 1) keyed on ``x``."""
    return hash32(x, salt) / F.lit(TWO_POW_32)
