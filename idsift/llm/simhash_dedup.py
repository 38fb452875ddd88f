"""SimHash near-duplicates, found through vantage-point trees.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in at most
``max_distance`` bits are linked, and linked texts form groups.

Two fingerprints within that distance differ in at most half of it in their upper
or in their lower 32 bits.  One vantage-point tree stands over each half.  A tree
node splits the values by their Hamming distance from a vantage point; by the
triangle inequality, a value can only have partners across the split if it lies
near the split distance, and only then is it sent to both sides.  The leaves are
the shards of the search: two partners always meet in one of them, and each shard
checks its pairs over all 64 bits.

Null and empty texts have fingerprint zero and are linked like any other.  Rows
with a null id take part, but never name a group, unless they have one to
themselves: its name is null.  Repeated rows and repeated ids are allowed: each row is linked by
its own text.  Empty tables give empty results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.llm.components import component_labels
from idsift.llm.shared import documents, stored, utf8
from idsift.session import ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Distinct fingerprints that a shard is planned for, and the most shards a tree may have.
SHARD_ROWS = 5_000
MAX_SHARDS = 131_072
SAMPLE_PER_SHARD = 16
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set when more than half of the shingles' hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, SEED) for s in shingles), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        octets = hashes[at : at + _BLOCK].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS,
                      name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint as a signed long with the same bits."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(values.view(np.int64))

    return docs.withColumn(name, fingerprints(utf8(F.col(f"`{text_column}`"))))


class Split(NamedTuple):
    """A tree node: values within ``radius`` of ``vantage`` go to ``inner``, others to ``outer``."""

    vantage: int
    radius: int
    inner: Split | int
    outer: Split | int


def build_tree(values: np.ndarray, shards: int) -> Split | int:
    """A tree over sampled 32-bit values, with about ``shards`` leaves numbered from 0.

    The sample only decides how evenly the shards fill, never which pairs are found."""
    leaves = iter(range(2 * shards + 2))

    def grow(part: np.ndarray, wanted: int) -> Split | int:
        if wanted < 2 or len(part) < 2:
            return next(leaves)
        distances = np.bitwise_count(part ^ part[0]).astype(int)
        radius = int(np.median(distances))
        if radius == distances.max():
            radius -= 1
        inside = distances <= radius
        if radius < 0 or not inside.any():
            return next(leaves)
        inner = grow(part[inside], wanted // 2)
        return Split(int(part[0]), radius, inner, grow(part[~inside], wanted - wanted // 2))

    return grow(values, shards)


def visits(tree: Split | int, values: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) for every leaf that may hold a partner within ``reach`` of a row's value."""
    rows, leaves, todo = [], [], [(tree, np.arange(len(values)))]
    while todo:
        node, at = todo.pop()
        if not len(at):
            continue
        if isinstance(node, int):
            rows.append(at)
            leaves.append(np.full(len(at), node))
            continue
        distances = np.bitwise_count(values[at] ^ np.uint32(node.vantage)).astype(int)
        todo.append((node.inner, at[distances - reach <= node.radius]))
        todo.append((node.outer, at[distances + reach > node.radius]))
    return (np.concatenate(rows), np.concatenate(leaves)) if rows else (np.zeros(0, int), np.zeros(0, int))


def star_links(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one of its group within this shard.

    Each group is grown from one member: those not yet in a group are compared with
    its newest members and leave the search when they join.  A dense group thus costs
    one link per member, not one per pair."""
    first = np.arange(len(fingerprints))
    left = np.arange(len(fingerprints))
    while len(left):
        seed, left = left[0], left[1:]
        frontier = fingerprints[seed : seed + 1]
        while len(frontier) and len(left):
            step, frontier = frontier[:64], frontier[64:]
            near = np.zeros(len(left), bool)
            for value in step:
                near |= np.bitwise_count(fingerprints[left] ^ value) <= max_distance
            joined, left = left[near], left[~near]
            first[joined] = seed
            frontier = np.concatenate([frontier, fingerprints[joined]])
    return first


def fingerprint_links(groups: DataFrame, max_distance: int = MAX_DISTANCE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (u, v) between distinct fingerprints ``fp`` that connect all within ``max_distance``.

    The trees are built from a sample of bounded size: at most ``SAMPLE_PER_SHARD``
    values for each of ``MAX_SHARDS`` shards."""
    spark = groups.sparkSession
    ship_package(spark)
    shards = min(MAX_SHARDS, -(-groups.count() // shard_rows))
    sampled = groups.select("fp").orderBy(F.xxhash64("fp"), "fp").limit(max(1, shards * SAMPLE_PER_SHARD))
    sample = np.array([r.fp for r in sampled.collect()], np.int64).view(np.uint64)
    halves = [(np.uint64(shift), (sample >> np.uint64(shift)).astype(np.uint32)) for shift in (0, 32)]
    trees = spark.sparkContext.broadcast([(shift, build_tree(half, shards)) for shift, half in halves])
    reach = max_distance // 2

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy(np.int64).view(np.uint64)
            for number, (shift, tree) in enumerate(trees.value):
                rows, leaves = visits(tree, (values >> shift).astype(np.uint32), reach)
                yield pd.DataFrame({"shard": leaves * 2 + number, "fp": batch["fp"].to_numpy()[rows]})

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        values = shard["fp"].to_numpy(np.int64)
        first = star_links(values.view(np.uint64), max_distance)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"u": values[linked], "v": values[first[linked]]})

    routed = groups.select("fp").mapInPandas(route, "shard long, fp long")
    return routed.groupBy("shard").applyInPandas(search, "u long, v long")


def group_near_duplicates(prints: DataFrame, id_column: str = "doc_id", max_distance: int = MAX_DISTANCE) -> DataFrame:
    """(fp, component_id): for every distinct ``fp`` of ``prints``, the smallest id it reaches."""
    groups = stored(prints.groupBy("fp").agg(F.min(id_column).alias("first_id")), "fingerprints")
    labels = component_labels(fingerprint_links(groups, max_distance)).withColumnRenamed("node", "fp")
    labelled = groups.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp"))
    smallest = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return labelled.join(smallest, "label").select("fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents without near-duplicates: of each group, the row with the smallest id stays.

    Rows are told apart by a key of their own, which is stored with them.  Ids may thus
    repeat or be null: null ones come last, and of equal ones any single row stays."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    keyed = stored(docs.select(row, F.monotonically_increasing_id().alias("key")), "keyed-documents")
    doc = F.col("doc")
    texts = keyed.select("key", doc.getField(id_column).alias("id"), doc.getField(text_column).alias("text"))
    prints = stored(with_fingerprints(texts, "text", shingle_words, "fp").select("key", "id", "fp"), "prints")
    grouped = prints.join(group_near_duplicates(prints, "key", max_distance), "fp")
    first = grouped.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    return keyed.join(first.select("first.key"), "key", "left_semi").select("doc.*")


def near_duplicates_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest ``doc_id`` among its near-duplicates."""
    docs = documents(spark, tables_dir, "doc_id", "text")
    prints = stored(with_fingerprints(docs, name="fp").select("doc_id", "fp"), "prints")
    groups = group_near_duplicates(prints)
    bits = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return prints.join(groups, "fp").select("doc_id", bits, "component_id")
