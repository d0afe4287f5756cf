"""Quality rules: a table of thresholds compiled into one Spark projection, without user functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SPACES = r"[\x20\x09-\x0D]+"
TRIMMED = " \t\n\x0b\x0c\r"

# Frequent function words of English, French, German and Spanish; a text in one of them holds several.
STOP_WORDS = (
    "a an and are as at be by for from have in is it not of on or that the this to was with "
    "au aux ce dans des du elle en est et il la le les mais ou par pas pour que qui se sur un une "
    "als auch auf aus bei das dem den der die ein eine er für ich im ist mit nicht sich sie und von war wie zu "
    "al como con de del el es las lo los más no para pero por se su sus una y ya"
).split()


class Rule(NamedTuple):
    """A text passes if ``low <= numerator / denominator <= high`` (a denominator of 0 counts as 1)."""

    name: str
    numerator: str
    denominator: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols", "n_symbols", "n_words", 0.0, 0.25),
    Rule("stop_words", "n_stop_words", "one", 2.0, float("inf")),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more, from the hash of the window at each word."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    found = F.transform(F.array(ordered), lambda s: F.filter(s, lambda x, i: (
        F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))[0]
    places = F.transform(F.array(F.sort_array(F.transform(found, lambda x: x["i"]))), lambda p: F.aggregate(
        F.zip_with(p, F.slice(p, F.lit(2), F.size(p)), lambda a, b: F.least(F.lit(WINDOW_WORDS), F.coalesce(b - a, F.lit(WINDOW_WORDS)))),
        F.lit(0), lambda total, n: total + n))
    return places[0]


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, measures): each row of ``docs`` as a struct, and counts over its whole text.

    Words are runs of characters other than ASCII white space.  Repeated words are those inside
    8-word windows found twice or more in the text.  A null text counts as empty: all counts are 0.
    Windows are hashed pair by pair (1, 2, 4, 8 words), so the cost is linear in the text's length,
    and nothing is shuffled.  Columns of ``docs`` may have any names, as they stay inside ``row``.
    """
    keep = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    split = docs.select(keep, body.alias("body")).select(
        "row", "body",
        F.array_remove(F.split("body", SPACES), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda x: F.btrim(x, F.lit(TRIMMED)) != "").alias("lines"),
    )
    stops = F.lit([w for s in STOP_WORDS for w in (s, s.capitalize())])
    n = F.size("words")
    counted = split.select(
        "row", n.alias("n"), F.transform("words", lambda w: F.xxhash64(w)).alias("h"),
        F.length(F.array_join("words", "")).alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.size(F.array_intersect("words", stops)).alias("n_stop_words"),
    )
    rest = [c for c in counted.columns if c != "h"]
    for step in (1, 2, 4):
        counted = counted.select(*rest, F.when(F.col("n") >= WINDOW_WORDS, F.zip_with(
            "h", F.slice("h", F.lit(step + 1), F.size("h")), lambda a, b: F.xxhash64(a, b))).alias("h"))
    windows = counted.withColumn("h", F.slice("h", F.lit(1), F.greatest(F.col("n") - (WINDOW_WORDS - 1), F.lit(0))))
    repeated = F.when(F.size(F.array_distinct("h")) < F.size("h"), _repeated_words(F.col("h"))).otherwise(0)
    long = lambda c: F.col(c).cast("long").alias(c)
    return windows.select("row", F.struct(
        F.col("n").cast("long").alias("n_words"), long("word_chars"), long("n_symbols"), long("n_dup_lines"),
        repeated.cast("long").alias("n_repeat_words"), long("n_lines"), long("n_stop_words"), F.lit(1).cast("long").alias("one"),
    ).alias("measures"))


def verdict(rules: tuple[Rule, ...] = RULES, measures: str = "measures") -> tuple[Column, Column]:
    """(failed the length or repetition base, names of the failed rules) as expressions over ``measures``."""
    m = F.col(measures)
    base = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
    failed = []
    for r in rules:
        ratio = m[r.numerator] / F.greatest(m[r.denominator], F.lit(1))
        failed.append(F.when(~ratio.between(F.lit(r.low), F.lit(r.high)), F.lit(r.name)))
    return base, F.array_compact(F.array(*failed))


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``measures``, ``base_failed``, ``failed_rules`` and ``kept``.

    A column of ``docs`` with one of these names is replaced.  An empty table stays empty.
    """
    base, failed = verdict(rules)
    judged = measure(docs, text).select("row", "measures", base.alias("base_failed"), failed.alias("failed_rules"))
    added = ["measures", "base_failed", "failed_rules", "kept"]
    kept = (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept")
    return judged.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added], *added[:3], kept)


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass every rule, with the same columns.

    The verdict goes through a one-element ``explode``: a filter on its result stays above the
    measuring projections, where a plain filter would be pushed below and measure every text again.
    """
    base, failed = verdict(rules)
    passed = F.explode(F.array(~base & (F.size(failed) == 0))).alias("passed")
    return measure(docs, text).select("row", passed).where("passed").select("row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    m = F.col("measures")
    return judge(docs).select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"), "base_failed", "kept", "failed_rules")
