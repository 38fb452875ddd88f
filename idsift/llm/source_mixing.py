"""Mixing sources to target weights by systematic sampling.

Each source gets a share of all words by its weight.  Every document of a source
then has the same expected number of copies: the source's target over its size.
These expectations are prefix-summed along the source, one random offset is
added, and a document is emitted once for each integer its stretch of the sum
crosses.  Documents lie in the order of their size, largest first, so every size
is taken in proportion and the words taken come near the target.

A source's documents are numbered in many small groups of size class and hash
block, which are then shifted by the counts of the groups before them.  A source
with a third of all rows is thus numbered by many tasks.

Null texts have no words.  A null source is a source of its own, after all others.
Repeated rows are drawn one by one.  Empty tables and sources without words give
targets of zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idsift.llm.shared import WORD, documents, stored

MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
SEED = 17
# Groups that a source's documents are numbered in: classes per doubling of size, and blocks in each.
CLASSES_PER_DOUBLING = 4
BLOCKS = 256

_SOURCE = ["named", "source"]
_GROUP = [*_SOURCE, "size_class", "block"]


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``named``, ``source``, ``source_size``).

    Sources in name order take the weights in turn.  The words are dealt out by
    weight; a source stops at ``max_copies`` times its size, and what it leaves
    is dealt out again.  Each deal is one aggregation, and the deals end when no
    further source stops."""
    number = F.row_number().over(Window.orderBy(F.desc("named"), "source")) - 1  # one row per source
    weight = F.get(F.array(*map(F.lit, weights)), number % len(weights)).cast("double")
    sources = stored(sizes.withColumn("weight", weight), "sources")
    cap = F.col("source_size") * max_copies
    level, stopped = 0.0, -1
    while True:
        full = F.col("weight") * level >= cap
        now = sources.agg(
            F.sum("source_size").alias("all"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0)).alias("dealt"),
            F.sum(F.when(~full, F.col("weight"))).alias("weights"),
            F.count(F.when(full, 1)).alias("stopped"),
        ).first()
        if now.stopped == stopped or not now.weights:
            break
        level, stopped = (now["all"] - now.dealt) / now.weights, now.stopped
    return sources.withColumn("target", F.least(F.col("weight") * level, cap.cast("double"))).drop("weight")


def draw(docs: DataFrame, size: Column, source_column: str = "source", weights: tuple[int, ...] = WEIGHTS,
         max_copies: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``size``, ``source_size``, ``target`` and ``copies``."""
    source = F.col(f"`{source_column}`").cast("string")
    frame = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        source.isNotNull().alias("named"),
        F.coalesce(source, F.lit("")).alias("source"),
        size.alias("size"),
    )
    frame = frame.withColumn("tie", F.xxhash64("doc", F.lit(seed)))
    frame = frame.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).cast("int"))
    frame = frame.withColumn("block", F.pmod("tie", F.lit(BLOCKS)).cast("int"))

    groups = stored(frame.groupBy(*_GROUP).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "groups")
    earlier = Window.partitionBy(*_SOURCE).orderBy(F.desc("size_class"), "block").rowsBetween(
        Window.unboundedPreceding, -1)
    targets = source_targets(groups.groupBy(*_SOURCE).agg(F.sum("words").alias("source_size")), weights, max_copies)
    before = groups.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n", "words")
    before = before.join(targets, _SOURCE)

    within = Window.partitionBy(*_GROUP).orderBy(F.desc("size"), "tie")
    placed = frame.withColumn("place", F.row_number().over(within)).join(before, _GROUP)
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("named", "source", F.lit(seed)), F.lit(1 << 32)) / F.lit(float(1 << 32))
    place = F.col("before") + F.col("place")
    crossed = F.floor(place * rate + offset) - F.floor((place - 1) * rate + offset)
    return placed.select("doc", "size", "source_size", "target", crossed.alias("copies"))


def mix(docs: DataFrame, text_column: str = "text", source_column: str = "source", **options) -> DataFrame:
    """The mixed documents in their own columns, each as often as it was drawn."""
    drawn = draw(docs, n_words(F.col(f"`{text_column}`")), source_column, **options).where("copies > 0")
    return drawn.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")


def mixture_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, its source's size and target, and the words the mixture takes of it."""
    sizes = documents(spark, tables_dir).select("doc_id", "source", n_words(F.col("text")).alias("size"))
    drawn = draw(sizes, F.col("size"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return drawn.select("doc.doc_id", "size", "source_size", "target", taken)
