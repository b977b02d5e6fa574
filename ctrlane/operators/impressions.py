"""Conventions of impression tables: key, label, column roles.

Impression tables carry a string key ``ID``; rows repeating a key are
re-delivered copies and count once.  The label ``clicked`` is a tinyint with
null read as 0.  Float columns are the numeric features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = "ID"
LABEL = "clicked"
SEQ = "seq"
TIME = "event_time"
CATEGORY_COLUMNS = ["gender", "age_group", "inventory_id", "day_of_week", "hour"]
CATEGORY_COLUMNS_WITH_CODE = CATEGORY_COLUMNS + ["l_feat_14"]
NA_LEVEL = "__NA__"
RARE_LEVEL = "__RARE__"
OTHER_LEVEL = "__OTHER__"
MISSING_LEVEL = "__MISSING__"


def distinct_rows(df: DataFrame, key: str = ID) -> DataFrame:
    """One row per key.  Copies are identical, so any row of a key will do.

    Planned as a partial + final hash aggregate on the key, so a key with
    many copies is collapsed map-side before the shuffle.
    """
    return df.dropDuplicates([key])


def label_col(name: str = LABEL) -> Column:
    """The label as tinyint 0/1 with null (or unparsable) read as 0."""
    return F.coalesce(F.col(name).try_cast("tinyint"), F.lit(0).cast("tinyint")).cast("tinyint")


def float_columns(df: DataFrame, exclude: tuple[str, ...] = (LABEL,)) -> list[str]:
    """Float and double columns in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.FloatType, T.DoubleType)) and f.name not in exclude]


def level_col(name: str, numeric: bool = False) -> Column:
    """A category level as text; null (and NaN for numbers) becomes ``__NA__``.

    Numeric codes are keyed by value, printed in Spark's shortest form; -0.0 is 0.0.
    """
    c = F.col(name)
    if numeric:
        return F.when(c.isNull() | F.isnan(c), F.lit(NA_LEVEL)).otherwise((c.cast("double") + F.lit(0.0)).cast("string"))
    return F.coalesce(c.cast("string"), F.lit(NA_LEVEL))
