"""The trie of conversation beginnings: which turns many conversations share.

A node stands for a beginning that some conversation has: its first d turns.  The trie is
built by halving depths, as in a van Emde Boas layout.  All conversations are cut at half
of the greatest depth, and the beginnings up to the cut get names.  The upper part and
all lower parts are then cut and named in the same step, until single turns are left.
A trie of depth D takes log2(D) steps, whose joins match one row with one row.

Names are 128-bit digests of the turns.  Those of runs of 2, 4, 8 ... turns are combined
beforehand, so no step ever holds a whole conversation in one row.

Totals over subtrees are grafted upward in the order of the cuts.  First each node gathers
what hangs between it and the next cut.  Then, from the coarsest cuts to the finest, it
adds the whole subtrees that begin at that next cut.

Turns are ordered by turn number, null first; equal numbers are ordered by content.
Null roles and texts are empty.  Conversations without turns are members of the root.
Turns with a null conversation id are left out.  Empty tables give an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idsift.llm.shared import stored
from idsift.plans.indexing import global_index
from idsift.session import ship_package

ROOT = b""
# Ids that travel in one row on their way to a digest.
IDS_IN_A_ROW = 1_000


def digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def turn_content() -> Column:
    """The digest of a turn's role and text."""
    return digest(digest(F.coalesce("role", F.lit(""))), digest(F.coalesce("text", F.lit("")))).alias("content")


def numbered_turns(turns: DataFrame, ties: Sequence[Column | str] = ("content",)) -> DataFrame:
    """Add ``at``, each turn's place in its conversation from 0, by ``turn`` and then ``ties``.

    All turns are sorted over all tasks, so a very long conversation is no burden to one."""
    placed = global_index(turns.where("conv_id is not null"), ["conv_id", "turn", *ties], "place")
    starts = placed.groupBy("conv_id").agg(F.min("place").alias("start"))
    return placed.join(starts, "conv_id").withColumn("at", F.col("place") - F.col("start")).drop("place", "start")


def _runs(turns: DataFrame, levels: int) -> list[DataFrame]:
    """For each level i, the names of all whole runs of 2 ** i turns: (conv_id, at, run)."""
    runs = [turns.select("conv_id", "at", F.col("content").alias("run"))]
    for _ in range(1, levels):
        half, odd = F.shiftright("at", 1).alias("at"), F.col("at") % 2 == 1
        first = runs[-1].where(~odd).select("conv_id", half, "run")
        second = runs[-1].where(odd).select("conv_id", half, F.col("run").alias("next"))
        joined = first.join(second, ["conv_id", "at"]).select("conv_id", "at", digest("run", "next").alias("run"))
        runs.append(stored(joined, "turn-runs"))
    return runs


def _cut(pieces: DataFrame, runs: DataFrame) -> DataFrame:
    """Pieces (conv_id, at, start, end) with ``cut``, the name at their half depth, null where they end before it.

    ``start`` and ``end`` name the beginnings up to the piece's borders; ``end`` is null
    where the conversation ends inside."""
    upper = runs.where("at % 2 = 0").select("conv_id", F.shiftright("at", 1).alias("at"), "run")
    return pieces.join(upper, ["conv_id", "at"], "left").select(
        "conv_id", "at", "start", F.when(F.col("run").isNotNull(), digest("start", "run")).alias("cut"), "end")


def _halves(cut: DataFrame) -> DataFrame:
    """The upper halves of all pieces, and the lower halves where there are any."""
    at = F.col("at") * 2
    upper = F.struct(at.alias("at"), "start", F.col("cut").alias("end"))
    lower = F.struct((at + 1).alias("at"), F.col("cut").alias("start"), "end")
    both = F.when(F.col("cut").isNull(), F.array(upper)).otherwise(F.array(upper, lower))
    return cut.select("conv_id", F.inline(both))


def _summed(rows: DataFrame, values: list[str], *more: Column) -> DataFrame:
    return rows.groupBy("name").agg(*[F.sum(v).alias(v) for v in values], *more)


def _subtree_totals(nodes: DataFrame, cuts: list[DataFrame], values: list[str]) -> DataFrame:
    """(name, values) summed over every node's subtree, from (name, level, values).

    ``level`` is that of the step that cut at the node's depth; ``cuts`` are the steps'
    distinct (start, cut, end), finest first."""
    within, left = [], nodes
    for level, cut in enumerate(cuts):
        within.append(left.where(F.col("level") == level).select("name", *values))
        passed = within[-1].join(cut.select(F.col("cut").alias("name"), "start").distinct(), "name")
        passed = passed.select(F.col("start").alias("name"), F.lit(None).cast("int").alias("level"), *values)
        above = left.where(F.col("level") > level).select("name", "level", *values)
        left = stored(_summed(above.union(passed), values, F.max("level").alias("level")), "gathered")
    totals = left.select("name", *values)
    for own, cut in zip(reversed(within), reversed(cuts)):
        below = cut.where("end is not null").select("cut", F.col("end").alias("name")).distinct().join(totals, "name")
        grafted = _summed(own.union(below.select(F.col("cut").alias("name"), *values)), values)
        totals = stored(totals.union(grafted), "grafted")
    return totals


def _digests_of_ids(ends: DataFrame) -> DataFrame:
    """(name, ends_sha256) from (name, conv_id): SHA-256 of each name's ids in ascending order.

    Ids are sorted over all tasks and packed, many to a row.  A name's rows then stream
    through one digest, which is all that is held of them."""
    ship_package(ends.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for name, rows in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=lambda row: row[0]):
                ids = [conv_id for _, conv_id in rows]
                for at in range(0, len(ids), IDS_IN_A_ROW):
                    part = ids[at : at + IDS_IN_A_ROW]
                    packed.append({"name": name, "first": part[0], "ids": ",".join(map(str, part))})
            if packed:
                yield pa.RecordBatch.from_pylist(packed)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashed = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
                if name == current:
                    hashed.update(b",")
                else:
                    if current is not None:
                        done.append({"name": current, "ends_sha256": hashed.hexdigest()})
                    current, hashed = name, hashlib.sha256()
                hashed.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done)
        if current is not None:
            yield pa.RecordBatch.from_pylist([{"name": current, "ends_sha256": hashed.hexdigest()}])

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ends.select("name", F.col("conv_id").cast("long")).repartitionByRange(parts, "name", "conv_id")
    packed = ordered.sortWithinPartitions("name", "conv_id").mapInArrow(pack, "name binary, first long, ids string")
    together = packed.repartition("name").sortWithinPartitions("name", "first")
    return together.mapInArrow(finish, "name binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over (conv_id, turn, role, text).

    ``members`` may name further conversations (conv_id), which have no turns.  A node is
    known by ``conv_id``, the smallest of the conversations that begin with it, and its
    ``depth``.  It has its parent's ``conv_id``, its numbers of conversations, children and
    leaves below it, a digest of the ids that end there, and ``saved_tokens``: the
    characters in its subtree that are shared, so that they need computing only once."""
    chars = F.length(F.coalesce("text", F.lit(""))).cast("long").alias("chars")
    narrow = turns.select("conv_id", "turn", turn_content(), chars)
    placed = stored(numbered_turns(narrow).drop("turn"), "turns")
    ids = placed.select("conv_id")
    ids = (ids if members is None else ids.union(members.select("conv_id").where("conv_id is not null"))).distinct()

    longest = placed.agg(F.coalesce(F.max("at") + 1, F.lit(0))).first()[0]
    levels = longest.bit_length()
    runs = _runs(placed, levels)
    pieces = ids.select("conv_id", F.lit(0).cast("long").alias("at"), F.lit(ROOT).alias("start"), F.lit(None).cast("binary").alias("end"))
    pieces, cuts = stored(pieces, "pieces"), []
    for level in reversed(range(levels)):
        cut = stored(_cut(pieces, runs[level]), "cuts")
        cuts.insert(0, cut.where("cut is not null").select("start", "cut", "end"))
        pieces = _halves(cut)

    # Pieces are single turns now, from one node to the next; the last of each conversation has no end.
    pieces = stored(pieces, "pieces")
    passed = pieces.where("end is not null").join(placed.select("conv_id", "at", "chars"), ["conv_id", "at"])
    keys = [F.col("end").alias("name"), F.col("start").alias("parent"), (F.col("at") + 1).alias("depth"), "chars"]
    counts = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    root = ids.groupBy(F.lit(ROOT).alias("name"), F.lit(None).cast("binary").alias("parent"),
                       F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("chars")).agg(*counts)
    nodes = stored(passed.groupBy(*keys).agg(*counts).union(root), "nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "name", "left").fillna(0, ["n_children"]), "nodes")
    lowest_bit = F.log2(F.col("depth").bitwiseAND(-F.col("depth"))).cast("int")
    own = nodes.select(
        "name",
        F.when(F.col("depth") > 0, lowest_bit).otherwise(levels).alias("level"),
        ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
    )
    totals = _subtree_totals(own, cuts, ["saved_tokens", "n_leaves"])
    digests = _digests_of_ids(pieces.where("end is null").select(F.col("start").alias("name"), "conv_id"))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "name").join(digests, "name", "left").join(parents, "parent", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
