"""Quality rules: a table of thresholds compiled into column expressions.

A document's measures are lengths, symbol, stop-word and line ratios. Each rule bounds one of
them. All rules become one projection of built-in expressions, so they run inside the scan's
stage without Python and without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that parts words.
SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, Spanish and French.
STOP_WORDS = ("the be to of and that have with is in it for was on are as by this at or an from "
              "der die das und zu den mit von ist ein eine sich auf nicht "
              "el la los las de que y en un una se por con para "
              "le les des et est une du dans qui pour sur pas au aux").split()


class Rule(NamedTuple):
    measure: str
    least: float | None
    most: float | None


#: A document is kept if all of these hold. Thresholds are wide: they single out junk.
RULES = (
    Rule("n_words", 10, None),
    Rule("repeat_ratio", None, 0.2),
    Rule("mean_word_length", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.03, None),
    Rule("duplicate_line_ratio", None, 0.5),
)
#: What is measured: columns of these names are replaced.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_stop_words",
            "mean_word_length", "symbols_per_word", "stop_word_ratio", "duplicate_line_ratio", "repeat_ratio")
#: Words of the windows that are looked for twice in a text.
WINDOW = 5


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _share(part: str, whole: Column) -> Column:
    return F.coalesce(F.col(part) / F.nullif(whole, F.lit(0)), F.lit(0.0))


def measure_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text; a null text has no words.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with
    a word), ``n_dup_lines`` (of these, equal to an earlier one), ``n_repeat_words`` (words in
    windows of five that the text has twice or more, the first included), ``n_stop_words``,
    and the ratios that the rules bound (that of stop words counts one more of each, as a short
    text may well have none). Windows are compared by their 64-bit hash.
    """
    # As one column, those of the table can't clash with what is added on the way.
    own = [F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]).alias("_own")]
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = docs.select(
        *own, whole.alias("_text"), F.array_remove(F.split(whole, r"[\x20\x09-\x0D]+"), "").alias("_words"),
        F.filter(F.split(whole, "\n"), lambda line: _without(line, SPACE) > 0).alias("_lines"))
    # A window's hash with its place; sorted, equal windows are neighbours.
    windows = words.select("*", F.when(
        F.size("_words") >= WINDOW,
        F.transform(F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW)))
    ).otherwise(F.array().cast("array<bigint>")).alias("_hashes"))
    ordered = windows.select("*", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ).otherwise(F.array().cast("array<struct<h: bigint, i: int>>")).alias("_ordered")).drop("_hashes")

    def neighbour(i: Column) -> Column:
        return F.get("_ordered", i)["h"]

    repeated = ordered.select("*", F.sort_array(F.transform(F.filter(
        "_ordered", lambda w, i: w["h"].eqNullSafe(neighbour(i - 1)) | w["h"].eqNullSafe(neighbour(i + 1))), lambda w: w["i"])).alias("_starts"))
    # Windows that overlap count their common words once.
    covered = F.aggregate("_starts", F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
                          lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")))["n"]
    counted = repeated.select(
        "_own", F.size("_words").cast("bigint").alias("n_words"), _without(F.col("_text"), SPACE).cast("bigint").alias("word_chars"),
        (F.length("_text") - _without(F.col("_text"), SYMBOLS)).cast("bigint").alias("n_symbols"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        covered.cast("bigint").alias("n_repeat_words"),
        F.size(F.filter("_words", lambda w: F.lower(F.translate(w, ".,;:!?", "")).isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"))
    n = F.col("n_words")
    return counted.select(
        "_own.*", *MEASURES[:7], _share("word_chars", n).alias("mean_word_length"), _share("n_symbols", n).alias("symbols_per_word"),
        ((F.col("n_stop_words") + 1) / (n + 1)).alias("stop_word_ratio"), _share("n_dup_lines", F.col("n_lines")).alias("duplicate_line_ratio"),
        _share("n_repeat_words", n).alias("repeat_ratio"))


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """One condition that holds where all rules do."""
    kept = F.lit(True)
    for rule in rules:
        if rule.least is not None:
            kept &= F.col(rule.measure) >= rule.least
        if rule.most is not None:
            kept &= F.col(rule.measure) <= rule.most
    return kept


def apply_quality_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The measures of :func:`measure_quality` and ``kept``, the verdict. All rows and other columns stay."""
    return measure_quality(docs, text).withColumn("kept", compile_rules(rules))
