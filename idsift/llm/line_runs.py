"""Repeated runs of lines, found with a suffix array over the corpus.

Every line becomes a number, and every text the sequence of its lines.  The suffixes of
all sequences are sorted by prefix doubling: their order by the first 2h lines follows
from the ranks by h lines at their start and h lines later.  Suffixes that share their
first lines lie together, as an interval with a longest common prefix.

A run counts when it has ``MIN_RUN_WORDS`` words or more, so short lines that any text
may hold, such as a greeting or a closing brace, do not.  For each line, the shortest
such runs that start and that end with it are looked up: the places of one run are one
interval.  Longer repeated runs are covered by these from end to end, which bounds the
doubling by ``MIN_RUN_WORDS`` however long the copies are.

Only lines that occur twice or more take part.  Lines without words are passed over, and
the white space between words does not matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idsift.llm.shared import joined_hashes, stored
from idsift.plans.indexing import global_index
from idsift.session import ship_package

MIN_RUN_WORDS = 20
# Documents whose lines a task numbers at a time.
CHUNK = 500


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, row, at, line, first, end): each line with words, its hash and its stretch of the text's words."""
    for batch in batches:
        for begin in range(0, batch.num_rows, CHUNK):
            rows = batch.slice(begin, CHUNK)
            texts = rows.column("lines")
            lines = texts.flatten()
            words = lines.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(words):
                continue
            sizes = np.diff(lines.offsets.to_numpy()).astype(np.int64)
            doc = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))[sizes > 0]
            sizes = sizes[sizes > 0]
            start = np.cumsum(sizes) - sizes
            place = (np.arange(len(words)) - np.repeat(start, sizes)).astype(np.uint64)
            line = np.add.reduceat(joined_hashes(words, place), start)
            opens = np.concatenate([[True], np.diff(doc) > 0])
            head = np.flatnonzero(opens)[np.cumsum(opens) - 1]
            first, of = start - start[head], pa.array(doc)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(of), rows.column("row").take(of), pa.array(np.arange(len(doc)) - head),
                 pa.array(line.view(np.int64)), pa.array(first), pa.array(first + sizes)],
                ["id", "row", "at", "line", "first", "end"])


def _shortest_runs(lines: DataFrame) -> DataFrame:
    """(id, row, at, n, first, end): the shortest full runs of ``n`` lines that start or end with each line.

    A run never leaves a stretch of consecutive ``lines``."""
    lines = lines.withColumn("stretch", F.col("at") - F.row_number().over(Window.partitionBy("row").orderBy("at")))

    def shortest(order: Column) -> Column:
        # A line has a word at least, so no run has more than MIN_RUN_WORDS lines.
        step = Window.partitionBy("row", "stretch").orderBy(order).rowsBetween(0, MIN_RUN_WORDS - 1)
        none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("words"))
        run = F.aggregate(F.collect_list(F.col("end") - F.col("first")).over(step), none, lambda run, words: F.when(
            run["words"] >= MIN_RUN_WORDS, run).otherwise(F.struct((run["n"] + 1).alias("n"), (run["words"] + words).alias("words"))))
        return F.when(run["words"] >= MIN_RUN_WORDS, run)

    both = lines.withColumn("ahead", shortest(F.col("at"))).withColumn("back", shortest(F.desc("at")))
    starting = F.struct("at", F.col("ahead.n"), "first", (F.col("first") + F.col("ahead.words")).alias("end"))
    ending = F.struct((F.col("at") - F.col("back.n") + 1).alias("at"), F.col("back.n"),
                      (F.col("end") - F.col("back.words")).alias("first"), "end")
    runs = F.array(F.when(F.col("ahead").isNotNull(), starting), F.when(F.col("back").isNotNull(), ending))
    return both.select("id", "row", F.explode(F.array_distinct(F.array_compact(runs))).alias("run")).select("id", "row", "run.*").distinct()


def _ranked(places: DataFrame, *keys: str) -> DataFrame:
    """Replace ``keys`` by ``rank``, the place of their values among all distinct ones, from 1.

    Only distinct values are sorted, so a very common run costs one row."""
    order = global_index(places.select(*keys).distinct(), keys, "rank").withColumn("rank", F.col("rank") + 1)
    return places.join(order, list(keys)).drop(*keys)


def later_runs(texts: DataFrame) -> DataFrame:
    """(row, first, end): stretches of words in runs of lines that already stand earlier.

    ``texts`` are (id, row, lines), with the hashes of each line's words.  Places are ordered
    by id, null first, then by row.  Rows with an equal ``row`` are one place."""
    ship_package(texts.sparkSession)
    id_type = texts.schema["id"].dataType.simpleString()
    lines = stored(texts.mapInArrow(_numbered, f"id {id_type}, row long, at long, line long, first long, end long"), "lines")
    again = lines.groupBy("line").agg(F.count(F.lit(1)).alias("places")).where("places > 1").select("line")
    lines = stored(lines.join(again, "line").dropDuplicates(["row", "at"]), "repeated-lines")
    runs = stored(_shortest_runs(lines), "line-runs")
    longest = runs.agg(F.max("n")).first()[0] or 0
    found = runs.select("row", "first", "end").limit(0)
    ranks, h = lines.select("row", "at", F.col("line").alias("head"), F.lit(0).alias("next")), 1
    while h <= longest:
        ranks = stored(_ranked(ranks, "head", "next"), "line-ranks")
        # Runs of h to 2h - 1 lines are told by the ranks of their first and their last h lines.
        head = ranks.select("row", "at", F.col("rank").alias("head"))
        tail = ranks.select("row", F.col("at").alias("last"), F.col("rank").alias("tail"))
        here = runs.where((F.col("n") >= h) & (F.col("n") < 2 * h)).withColumn("last", F.col("at") + F.col("n") - h)
        placed = here.join(head, ["row", "at"]).join(tail, ["row", "last"])
        place, interval = F.struct("id", "row", "at"), ["n", "head", "tail"]
        originals = placed.groupBy(*interval).agg(F.min(place).alias("original"), F.count(F.lit(1)).alias("places")).where("places > 1")
        later = placed.join(originals, interval).where(place > F.col("original")).select("row", "first", "end")
        found = found.union(stored(later, "line-copies"))  # else the last plan would hold all rounds
        following = ranks.select("row", (F.col("at") - h).alias("at"), F.col("rank").alias("next"))
        ranks = ranks.withColumnRenamed("rank", "head").join(following, ["row", "at"], "left").fillna(0, ["next"])
        h *= 2
    return found
