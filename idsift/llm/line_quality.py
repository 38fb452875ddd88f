"""Line-first cleaning of documents.

Every line is judged on its own: lines of doubled punctuation marks, navigation
lines and boilerplate lines are removed, and all others stay, blank ones too.  A
document is then rejected when it lost too much of its text, when it is too short, or when most of its words
repeat.  Each document is judged within its own row, so the job has no shuffle.

Null texts have no words and are rejected.  Empty tables give empty results.
Repeated rows are judged one by one.  The other columns of the input are never
looked at, so their names are free.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.llm.shared import WHITE_SPACE, bound, documents, with_new_text

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_SHARE = 0.5

# Two ASCII punctuation marks or symbols in a row, as in "SALE!!" or "word***".
DOUBLED_MARKS = r"[!-/:-@\[-`{-~]{2,}"
MENU_SEPARATORS = r"[|»›•·]"
# Phrases of site furniture; a short line that holds one says nothing else.
BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|cookie policy|terms of (use|service)|accept cookies"
    r"|skip to (main )?content|enable javascript|subscribe to our|click here|sign up for"
)
BOILERPLATE_MAX_CHARS = 200


def line_fails(line: Column) -> Column:
    """True for a line that is mostly doubled marks, a menu, or boilerplate.

    Marks and separators must come at least three times and once in every 24
    or 40 characters, so prose with a few of them stays."""
    length = F.length(line)
    marks = F.regexp_count(line, F.lit(DOUBLED_MARKS))
    separators = F.regexp_count(line, F.lit(MENU_SEPARATORS))
    return (
        ((marks >= 3) & (marks * 24 > length))
        | ((separators >= 3) & (separators * 40 > length))
        | ((length <= BOILERPLATE_MAX_CHARS) & line.rlike(BOILERPLATE))
    )


def _n_repeated(values: Column) -> Column:
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _window_hashes(words: Column) -> Column:
    """A hash of every three consecutive words."""
    n = F.size(words)
    hashes = F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(n >= 3, hashes).otherwise(F.array().cast("array<bigint>"))


def _words_in_repeats(pairs: Column) -> Column:
    """Number of words in windows found twice or more; ``pairs`` are sorted (hash, position).

    Equal windows lie side by side there.  A window adds three words, or fewer
    where it overlaps the one before it."""

    def has_twin(pair: Column, k: Column) -> Column:
        return (F.get(pairs, k - 1)["h"].eqNullSafe(pair["h"])) | (F.get(pairs, k + 1)["h"].eqNullSafe(pair["h"]))

    starts = F.sort_array(F.transform(F.filter(pairs, has_twin), lambda pair: pair["i"]))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
        lambda acc: acc["n"],
    )
    return F.coalesce(covered, F.lit(0)).cast("long")


def judge(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its columns), the measures, ``clean_text`` and ``kept``.

    Each step carries only what later steps need, since word arrays are several
    times as large as the text."""
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text.alias("text"))
    frame = frame.select(
        "doc",
        "text",
        F.array_remove(F.split("text", WHITE_SPACE), "").alias("words"),
        F.split("text", "\n").alias("lines"),
    )
    frame = frame.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(F.filter("lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]")), _n_repeated).alias("n_dup_lines"),
        F.length("text").alias("n_text"),
        F.array_join(F.filter("lines", lambda line: ~line_fails(line)), "\n").alias("clean_text"),
        bound(F.col("words"), _window_hashes).alias("windows"),
    )
    # Most texts repeat no window and skip the sort.
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    frame = frame.withColumn("pairs", F.when(repeats, pairs)).drop("windows")
    frame = frame.withColumn("n_repeat_words", bound(F.col("pairs"), _words_in_repeats)).drop("pairs")
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED_PERCENT
    )
    return frame.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (F.length("clean_text") >= F.col("n_text") * MIN_KEPT_SHARE)
    )


def keep_clean(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines, in their own columns."""
    return with_new_text(judge(docs, text_column).where("kept"), text_column, F.col("clean_text"))


def line_quality_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = judge(documents(spark, tables_dir, "doc_id", "text"))
    return judged.select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
