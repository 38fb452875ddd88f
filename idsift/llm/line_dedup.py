"""Removal of repeated passages: later copies are deleted.

Runs of whole lines come from the suffix array of ``line_runs`` and count from
``MIN_RUN_WORDS`` words on, so footers and notices go even if they are short.

Passages of ``MIN_WORDS`` words or more may also start and end inside a line.  The suffix
array cannot see those ends.  They are found through windows of ``MIN_WORDS`` words, which
cover any longer passage from end to end.

Each window has a key: the smallest hash among its runs of ``KEY_WORDS`` words.  Equal
windows have equal keys, and neighbours mostly share theirs, so windows travel as arrays,
many to a key.  Two passes over the texts keep the others at home:

1. Keys are counted.  A fixed-size bitmap remembers those at two places or more.
2. Windows with such keys meet by key, in the order of their places.  All but the first
   of equal windows are later copies.  A fuller bitmap moves more windows, but loses none.

Words are separated by ASCII white space, whose amount does not matter.  Places are
ordered by document id, null first, then by row.  The first copy of every passage
stays; of one that overlaps its own copy, only the start before the copy does.
Null texts stay null.  Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idsift.llm.line_runs import later_runs
from idsift.llm.shared import WHITE_SPACE, WORD, bound, documents, joined_hashes, stored, with_new_text
from idsift.session import ship_package

MIN_WORDS = 50
KEY_WORDS = 16
# Bits of the bitmap of repeated keys: 16 MB.
KEY_BITS = 1 << 27
# Documents whose windows a task computes at a time.
CHUNK = 500


def _runs(words: np.ndarray, length: int, join=joined_hashes) -> np.ndarray:
    """``join`` over every run of ``length`` values: doubled, then two overlapping parts."""
    size = 1
    while 2 * size <= length:
        words = join(words[:-size], words[size:])
        size *= 2
    rest = length - size
    return join(words[:-rest], words[rest:]) if rest else words


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(rows, doc, at, words, grams, keys): the batch rows with words, and for each of their
    word positions the document and place; ``keys`` is 0 where no window starts."""
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK):
            rows = batch.slice(start, CHUNK)
            lists = rows.column("words")
            words = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            if len(words) < MIN_WORDS:
                continue
            sizes = np.diff(lists.offsets.to_numpy())
            doc = np.repeat(np.arange(len(sizes)), sizes)
            at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            grams = _runs(words, KEY_WORDS)
            keys = np.zeros(len(words), np.uint64)
            smallest = _runs(grams, MIN_WORDS - KEY_WORDS + 1, np.minimum)
            whole = doc[:len(smallest)] == doc[MIN_WORDS - 1:]
            keys[:len(smallest)][whole] = np.maximum(smallest[whole], np.uint64(1))
            yield rows, doc, at, words, grams, keys


def _key_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, n): how many places give a key to a window around them."""
    for _, _, _, _, grams, keys in _chunks(batches):
        around = np.concatenate([np.zeros(MIN_WORDS - KEY_WORDS, np.uint64), keys[:len(grams)]])
        # No window's key exceeds the runs in it, so the largest key around a run tells whether it is one.
        chosen = _runs(around, MIN_WORDS - KEY_WORDS + 1, np.maximum) == np.maximum(grams, np.uint64(1))
        found, n = np.unique(grams[chosen], return_counts=True)
        yield pa.RecordBatch.from_arrays([np.maximum(found, np.uint64(1)).view(np.int64), n.astype(np.int64)], ["key", "n"])


def _repeated_keys(texts: DataFrame) -> np.ndarray:
    """The bitmap of keys at two places or more, one bit to a key's lowest bits."""
    keys = texts.select("words").mapInArrow(_key_counts, "key long, n long")
    bit = F.col("key").bitwiseAND(F.lit(KEY_BITS - 1)) + 1
    again = keys.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select(bit.alias("bit"))
    parts = again.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros((KEY_BITS // 32768, 4096), np.uint8)
    for part in parts.toLocalIterator():
        bitmap[part.bucket - 1] = np.frombuffer(part.bits, np.uint8)
    return bitmap.reshape(-1)


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, first, end): words of windows that stand earlier, from rows sorted by key and place."""
    last_key, seen, last_place = None, np.zeros(0, np.uint64), None
    for batch in batches:
        key, row, first = (batch.column(name).to_numpy() for name in ("key", "row", "first"))
        if not len(key):
            continue
        lists = batch.column("windows")
        sizes = np.diff(lists.offsets.to_numpy())
        windows = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        # Rows with the same id and text are one place.
        same = np.zeros(len(key), bool)
        same[1:] = (key[1:] == key[:-1]) & (row[1:] == row[:-1]) & (first[1:] == first[:-1])
        same[0] = last_place == (key[0], row[0], first[0])
        last_place = (key[-1], row[-1], first[-1])
        known = seen if last_key == key[0] else seen[:0]
        of = np.repeat(np.arange(len(key)), sizes)
        marked = joined_hashes(key.view(np.uint64)[of], windows)
        together = np.concatenate([known, marked])
        original = np.unique(together, return_index=True)[1]
        copy = np.ones(len(together), bool)
        copy[original] = False
        copy = copy[len(known):] & ~same[of]
        of_last = marked[key[of] == key[-1]]
        seen = np.unique(np.concatenate([known, of_last]) if last_key == key[-1] else of_last)
        last_key = key[-1]
        at = np.arange(len(windows)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of]
        place = np.flatnonzero(copy)
        if not len(place):
            continue
        start = np.concatenate([[True], (np.diff(place) > 1) | (np.diff(of[place]) > 0)])
        begin, end = place[start], place[np.concatenate([start[1:], [True]])]
        yield pa.RecordBatch.from_arrays([row[of[begin]], at[begin], at[end] + MIN_WORDS], ["row", "first", "end"])


def later_copies(texts: DataFrame) -> DataFrame:
    """(row, first, end): stretches of words that already stand earlier, from (id, row, words)."""
    spark = texts.sparkSession
    ship_package(spark)
    bitmap = spark.sparkContext.broadcast(_repeated_keys(texts))

    def meeting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = bitmap.value
        for rows, doc, at, words, _, keys in _chunks(batches):
            bit = keys & np.uint64(KEY_BITS - 1)
            again = (repeated[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1
            place = np.flatnonzero((again > 0) & (keys > 0))
            if not len(place):
                continue
            windows = _runs(words, MIN_WORDS)[place]
            start = np.flatnonzero(np.concatenate(
                [[True], (np.diff(place) > 1) | (np.diff(doc[place]) > 0) | (keys[place][1:] != keys[place][:-1])]))
            head = place[start]
            offsets = pa.array(np.append(start, len(place)).astype(np.int32))
            of = pa.array(doc[head])
            yield pa.RecordBatch.from_arrays(
                [keys[head].view(np.int64), rows.column("id").take(of), rows.column("row").take(of), at[head],
                 pa.ListArray.from_arrays(offsets, pa.array(windows.view(np.int64)))],
                ["key", "id", "row", "first", "windows"])

    id_type = texts.schema["id"].dataType.simpleString()
    met = texts.mapInArrow(meeting, f"key long, id {id_type}, row long, first long, windows array<long>")
    met = met.repartition("key").sortWithinPartitions("key", "id", "row", "first")
    return met.select("key", "row", "first", "windows").mapInArrow(_later, "row long, first long, end long")


def find_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its columns) and ``deleted``, the stretches (first, end) of words to delete.

    ``end`` is the place after the last word.  Rows that share both id and text count as one place and are changed alike."""
    text = F.col(f"`{text_column}`")
    id_, row = F.col(f"`{id_column}`").alias("id"), F.xxhash64(f"`{id_column}`", text).alias("row")

    def hashes(part: Column) -> Column:
        return F.transform(F.array_remove(F.split(part, WHITE_SPACE), ""), lambda w: F.xxhash64(w))

    full = F.coalesce(text, F.lit(""))
    lines = docs.select(id_, row, F.transform(F.split(full, "\n"), hashes).alias("lines"))
    windows = later_copies(docs.select(id_, row, hashes(full).alias("words")))
    copies = stored(later_runs(lines).union(windows), "passage-copies")
    # Stretches that touch or overlap become one.
    ordered = Window.partitionBy("row").orderBy("first", "end")
    before = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opened = copies.withColumn("opens", F.when(F.col("first") <= before, 0).otherwise(1))
    numbered = opened.withColumn("stretch", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    merged = numbered.groupBy("row", "stretch").agg(F.min("first").alias("first"), F.max("end").alias("end"))
    deleted = merged.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("deleted"))
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    none = F.array().cast(deleted.schema["deleted"].dataType)
    return docs.select(doc, row).join(deleted, "row", "left").select("doc", F.coalesce("deleted", none).alias("deleted"))


def text_left(text: Column, deleted: Column) -> Column:
    """The text without the ``deleted`` words and the white space after each; all else stays as it is."""

    def kept(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0).cast("long")), F.transform(deleted, lambda d: d["end"]))
        ends = F.concat(F.transform(deleted, lambda d: d["first"]), F.array(F.size(words).cast("long")))
        parts = F.zip_with(starts, ends, lambda a, b: F.array_join(F.slice(words, (a + 1).cast("int"), (b - a).cast("int")), ""))
        return F.array_join(parts, "")

    words = F.regexp_extract_all(text, F.lit(f"((?:^{WHITE_SPACE})?{WORD}(?:{WHITE_SPACE})?)"), F.lit(1))
    return F.when(F.size(deleted) > 0, bound(words, kept)).otherwise(text)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without later copies of repeated passages, in their own columns."""
    found = find_repeats(docs, id_column, text_column)
    left = text_left(F.col("doc")[text_column], F.col("deleted")).alias("left")
    return with_new_text(found.select("doc", left), text_column, F.col("left"))


def line_repeats_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's stretches of words that repeat an earlier passage, their number of words, and the text that is left."""
    found = find_repeats(documents(spark, tables_dir, "doc_id", "text"))
    n_deleted = F.aggregate("deleted", F.lit(0).cast("long"), lambda n, d: n + d["end"] - d["first"])
    return found.select("doc.doc_id", n_deleted.alias("n_deleted"), "deleted",
                        text_left(F.col("doc.text"), F.col("deleted")).alias("text"))
