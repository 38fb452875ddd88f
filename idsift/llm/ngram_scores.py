"""Stupid-backoff language-model scores, computed with joins and counts.

The corpus is its own training data: every text is scored with the counts of all other
texts, which are those of the corpus less its own.  A word scores the share of its word
pair among all occurrences of the word before it; a pair that no other text has scores
``BACKOFF`` times the word's own share instead.  A document's score is the mean logarithm
over its words.

Each text's distinct pairs are dealt out by their hash and counted where they meet.  They
travel as arrays, many pairs to a row, with the text's own counts of the pair and of both
words.  Each then needs the corpus count of one word: of its first word if another text
has the pair, else of its second.

- A pair with more than one in ``HOT`` of all places would crowd one task.  Both its
  words are as frequent, so such pairs are found among few candidates, counted ahead, and
  dealt out by text.
- Words with more than one in ``FREQUENT`` of all places are looked up in a broadcast
  table, which can have no more than ``FREQUENT`` rows.  Rarer words are joined.

Words are told apart by 32-bit hashes.  Null and empty texts have no words and a null
score.  Copies count for each other and get equal scores.  Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idsift.llm.shared import WHITE_SPACE, bound, documents, stored
from idsift.session import ship_package

BACKOFF = 0.4
HOT = 200
FREQUENT = 1_000_000
# Pairs that a partition is planned for, and the most partitions; larger ones are sorted on disk.
PARTITION_PAIRS = 2_000_000
MAX_PARTITIONS = 10_000
# Pairs that a task packs at a time.
PACKED_PAIRS = 1_000_000
# Texts whose pairs a task counts at a time.
CHUNK = 500
# Stands before the first word of every text.
START = 0


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n): occurrences of every word, and of the start of a text, from (key, words)."""
    return texts.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_pairs(texts: DataFrame) -> DataFrame:
    """(first, word) for every word of every text."""

    def pairs(words: Column) -> Column:
        following = F.slice(words, 2, F.size(words))
        return F.transform(following, lambda word, i: F.struct(F.get(words, i).alias("first"), word.alias("word")))

    return texts.select(F.inline(bound(F.col("words"), pairs)))


def packed_pair() -> Column:
    """Both words in one number: narrow rows, and a sort by a single key."""
    return F.shiftleft(F.col("first").cast("long"), 32).bitwiseOR(F.col("word").bitwiseAND(F.lit((1 << 32) - 1)))


def hot_pairs(pairs: DataFrame, words: DataFrame, places: int) -> DataFrame:
    """(pair, hot): counts of pairs at more than one in ``HOT`` of all places; fewer than ``HOT`` rows."""
    frequent = F.broadcast(words.where(F.col("n") * HOT > places).select("word"))
    candidates = pairs.join(frequent, "word").join(frequent.withColumnRenamed("word", "first"), "first")
    counted = candidates.groupBy(packed_pair().alias("pair")).agg(F.count(F.lit(1)).alias("hot"))
    return stored(counted.where(F.col("hot") * HOT > places), "hot-pairs")


def _own_pairs(rows: pa.RecordBatch) -> np.ndarray:
    """Every text's distinct pairs, as columns: key, pair, and the text's own counts of the pair, its first and its second word."""
    lists = rows.column("words")
    words = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = np.diff(lists.offsets.to_numpy())
    text = np.repeat(np.arange(len(sizes), dtype=np.int64), sizes)
    bits = words.astype(np.int64) & 0xFFFFFFFF
    _, single, counts = np.unique((text << 32) | bits, return_inverse=True, return_counts=True)
    at = np.flatnonzero(text[1:] == text[:-1])
    _, chosen, times = np.unique((single[at] << 32) | single[at + 1], return_index=True, return_counts=True)
    order = np.argsort(at[chosen])
    at, times = at[chosen][order], times[order]
    keys = rows.column("key").to_numpy()[text[at]]
    return np.stack([keys, (bits[at] << 32) | bits[at + 1], times, counts[single[at]], counts[single[at + 1]]])


def dealt_by_pair(texts: DataFrame, hot: list[int], places: int) -> DataFrame:
    """(part, key, pair, times, own_first, own_word): every text's distinct pairs with its own counts.

    Equal pairs are in the same partition ``part``, except for the ``hot`` ones."""
    ship_package(texts.sparkSession)
    parts = min(MAX_PARTITIONS, places // PARTITION_PAIRS + 1)

    def packed(pairs: np.ndarray, counts: str) -> pa.RecordBatch:
        dealt = np.where(np.isin(pairs[1], hot), pairs[0], pairs[1]).view(np.uint64)
        mixed = dealt * np.uint64(0x9E3779B97F4A7C15)  # spreads every bit to the upper ones
        part = ((mixed >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        present, starts = np.unique(part[order], return_index=True)
        offsets = pa.array(np.append(starts, len(part)).astype(np.int32))
        pairs = pairs[:, order]
        none = pa.nulls(len(present))
        columns = [pa.ListArray.from_arrays(offsets, pa.array(column)) for column in pairs[:2]]
        for kind, dtype in (("small", np.int8), ("large", np.int32)):
            type_ = pa.list_(pa.from_numpy_dtype(dtype))
            columns += [pa.ListArray.from_arrays(offsets, pa.array(column.astype(dtype))) if kind == counts
                        else none.cast(type_) for column in pairs[2:]]
        return pa.RecordBatch.from_arrays([pa.array(present), *columns], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most counts fit a byte, which halves what they add; the others travel apart.
        held = {"small": [], "large": []}
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                pairs = _own_pairs(batch.slice(start, CHUNK))
                small = pairs[2:].max(axis=0, initial=0) < 128
                for counts, chosen in (("small", small), ("large", ~small)):
                    held[counts].append(pairs[:, chosen])
                    if sum(p.shape[1] for p in held[counts]) >= PACKED_PAIRS:
                        yield packed(np.concatenate(held[counts], axis=1), counts)
                        held[counts] = []
        for counts, left in held.items():
            if any(p.shape[1] for p in left):
                yield packed(np.concatenate(left, axis=1), counts)

    own = ["times", "own_first", "own_word"]
    names = ["part", "key", "pair", *[f"small_{c}" for c in own], *[f"large_{c}" for c in own]]
    types = ["int", *["array<long>"] * 2, *["array<tinyint>"] * 3, *["array<int>"] * 3]
    moved = texts.mapInArrow(pack, ", ".join(f"{n} {t}" for n, t in zip(names, types))).repartitionById(parts, F.col("part"))
    counts = [F.coalesce(F.col(f"small_{c}").cast("array<int>"), f"large_{c}").alias(c) for c in own]
    return moved.select("part", F.inline(F.arrays_zip("key", "pair", *counts)).alias("key", "pair", *own))


def backoff_scores(texts: DataFrame) -> DataFrame:
    """(key, lm_score) from (key, words): mean log-scores of texts with words."""
    start = F.array(F.lit(START))
    texts = texts.where(F.size("words") > 0).select("key", F.concat(start, "words").alias("words"))
    words = stored(word_counts(texts), "word-counts")
    places = words.where(F.col("word") != START).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hot = hot_pairs(word_pairs(texts), words, places)
    met = dealt_by_pair(texts, [r.pair for r in hot.collect()], places)
    met = met.withColumn("met", F.sum("times").over(Window.partitionBy("part", "pair"))).join(F.broadcast(hot), "pair", "left")

    # All counts are those of the other texts.
    others = F.coalesce("hot", "met") - F.col("times")
    first, word = F.shiftright("pair", 32).cast("int"), F.shiftright(F.shiftleft("pair", 32), 32).cast("int")
    looked_up = met.select("key", "times", others.alias("pairs"), (first == START).alias("starts"),
                           F.when(others > 0, first).otherwise(word).alias("word"),
                           F.when(others > 0, F.col("own_first")).otherwise(F.col("own_word")).alias("own"))
    n = F.col("n") - F.col("own")
    # The size of the other texts, by which unknown pairs are divided, follows at the end.
    score = F.col("times") * F.when(F.col("pairs") > 0, F.ln(F.col("pairs") / n)).otherwise(F.ln((n + 1) * BACKOFF))
    frequent = words.where(F.col("n") * FREQUENT > places)
    summed = stored(looked_up.join(F.broadcast(frequent), "word", "left").groupBy("key").agg(
        F.sum(score).alias("total"),
        F.sum("times").alias("n_words"),
        F.sum(F.when(F.col("pairs") > 0, 0).otherwise(F.col("times"))).alias("unknown"),
        F.sum(F.when(F.col("starts"), F.col("times")).otherwise(0)).alias("copies"),
        F.collect_list(F.when(F.col("n").isNull(), F.struct("word", "pairs", "own", "times"))).alias("rare"),
    ), "frequent-scores")
    rare = summed.select("key", F.inline("rare")).join(words, "word").select("key", score.alias("total"))
    sums = ["total", "n_words", "unknown", "copies"]
    every = summed.select("key", *sums).unionByName(rare, allowMissingColumns=True)
    every = every.groupBy("key").agg(*[F.sum(c).alias(c) for c in sums])
    # A word that the other texts lack counts as one occurrence.
    size = F.lit(places) - F.col("n_words") / F.col("copies") + 1
    total = F.col("total") - F.col("unknown") * F.ln(size)
    return every.select("key", (total / F.col("n_words")).alias("lm_score"))


def score(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``lm_score`` (mean log-score of a word) and ``perplexity`` of every document."""
    text = F.col(f"`{text_column}`")
    key = F.xxhash64(id_column, text)
    words = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), ""), lambda w: F.hash(w))
    texts = docs.select(key.alias("key"), words.alias("words"))
    scores = backoff_scores(texts)
    return docs.select(id_column, key.alias("key")).join(scores, "key", "left").select(
        id_column, "lm_score", F.exp(-F.col("lm_score")).alias("perplexity"))


def lm_scores_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document; low scores mark unusual text."""
    return score(documents(spark, tables_dir, "doc_id", "text"))
