"""Click reports: where clicks happen, and which history tokens go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlane.functions.sequences import parse_tokens
from ctrlane.jobs.common import train_rows
from ctrlane.operators.impressions import LABEL, SEQ, TIME

#: Names of the levels of a cube over day and slot, by its grouping id.
GROUPINGS = ("day_slot", "day", "slot", "all")


def slot_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions, clicks and click rate per UTC day and ad slot, per day, per slot and overall.

    ``grouping`` names a row's level. Rows without a day or slot are groups of their own.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(TIME) / 86400).cast("int"))
    rows = train_rows(spark, data_dir).select(day.alias("day"), "inventory_id", LABEL)
    level = F.element_at(F.array(*map(F.lit, GROUPINGS)), F.grouping_id().cast("int") + 1)
    return rows.cube("day", "inventory_id").agg(
        level.alias("grouping"), F.count(F.lit(1)).alias("impressions"), F.sum(LABEL).alias("clicks"),
        F.avg(LABEL).alias("click_rate")).select("grouping", "day", "inventory_id", "impressions", "clicks", "click_rate")


def token_click_rates(spark: SparkSession, data_dir: str, weight: float = 50.0) -> DataFrame:
    """Per history token, how many impressions have it, how many of them clicked, and the lift.

    Rates are smoothed by ``weight`` impressions at the overall click rate, so a rare token
    shows little lift. A token counts once per history.
    """
    train = train_rows(spark, data_dir)
    tokens = train.select(LABEL, F.explode(F.array_distinct(parse_tokens(SEQ))).alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("histories"), F.sum(LABEL).alias("clicks"))
    smoothed = (F.col("clicks") + weight * F.col("prior")) / (F.col("histories") + weight)
    return counts.crossJoin(F.broadcast(train.agg(F.avg(LABEL).alias("prior")))).select(
        "token", "histories", "clicks", (F.col("clicks") / F.col("histories")).alias("click_rate"),
        smoothed.alias("smoothed_rate"), (smoothed / F.nullif("prior", F.lit(0.0))).alias("lift"))
