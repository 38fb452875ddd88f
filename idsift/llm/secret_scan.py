"""Secrets in texts, told apart by who owns them.

Every text is searched for assignments, access keys and long hexadecimal strings,
which are always reported, and for other long opaque strings.  The values' hashes
are counted over the whole corpus by distinct owner and repository.  A value that
many owners hold is an example that people copy; a value of one or two owners looks
live.  Opaque strings are reported only where they look live.

Null texts are empty.  A null owner or repository counts as one of its own.  Rows
are told apart by place, not by id, so null and repeated ids are allowed.  Empty
tables give empty results.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.llm.shared import bound, documents, stored

# Values with more owners are examples.
MAX_OWNERS = 2


class Kind(NamedTuple):
    """A kind of secret: its pattern, and which group holds the value of at least ``min_chars``."""

    name: str
    pattern: str
    value_group: int
    min_chars: int


BASE_KINDS = (
    Kind("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Kind("hex", r"[0-9a-f]{24,}", 0, 24),
)
OPAQUE = Kind("opaque", r"[A-Za-z0-9_-]{32,}", 0, 32)
KINDS = (*BASE_KINDS, OPAQUE)

_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _spans(text: Column, rank: int) -> Column:
    """Places of a kind's matches in code points, end exclusive.

    The text split at the matches gives the gaps between them; gaps and matches in
    turn add up to each match's start."""
    kind = KINDS[rank]
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.value_group)) if kind.value_group else matches
    pieces = F.arrays_zip(F.split(text, kind.pattern).alias("gap"), matches.alias("match"), values.alias("value"))

    def add(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), piece["value"].alias("value"))
        holds = F.length(piece["value"]) >= kind.min_chars
        return F.struct(end.alias("at"), F.when(holds, F.concat(acc["spans"], F.array(span))).otherwise(acc["spans"])
                        .alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    found = F.aggregate(pieces, start, add, lambda acc: acc["spans"])
    return F.when(text.rlike(kind.pattern), found).otherwise(F.array().cast(_SPANS))


def find_candidates(docs: DataFrame, text_column: str, owner: Column, repository: Column) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``owner``, ``repository`` and ``spans``.

    Opaque strings need digits and letters of both cases, and lie outside the other spans."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column]).alias("doc")
    text = F.coalesce(F.col(f"`{text_column}`"), F.lit(""))
    frame = docs.select(row, owner.alias("owner"), repository.alias("repository"), text.alias("text"))
    base = F.concat(*[_spans(F.col("text"), rank) for rank in range(len(BASE_KINDS))])
    frame = frame.withColumn("base", base).withColumn("more", _spans(F.col("text"), len(BASE_KINDS)))

    def new(base_spans: Column) -> Column:
        return F.filter("more", lambda s: (
            s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]")
            & ~F.exists(base_spans, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))

    hashed = F.transform(F.concat("base", bound(F.col("base"), new)), lambda s: s.withField("value", F.sha2(s["value"], 256)))
    return frame.select("doc", "owner", "repository", F.array_sort(hashed).alias("spans"))


def ownership(candidates: DataFrame) -> DataFrame:
    """``owners`` and ``repositories`` that hold each value, one row per value.

    Repeats are dropped before each shuffle, so a value copied into a third of all
    documents costs one row per owner and repository."""
    held = candidates.select(F.explode("spans.value").alias("value"), "owner", "repository").distinct()
    by_owner = held.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("repositories"))
    return by_owner.groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories"))


def scan(docs: DataFrame, owner: Column, repository: Column, text_column: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its columns without the text) and ``spans``.

    Each span has start, end, kind, the value's hash, its owners and repositories,
    and whether it looks live.  Values themselves are never stored."""
    found = find_candidates(docs, text_column, owner, repository)
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "secret-scan")
    single = found.where(F.size("spans") > 0).select("row", "doc", F.explode("spans").alias("s"))
    counted = single.join(ownership(found).withColumnRenamed("value", "v"), F.col("s.value") == F.col("v"))
    live = F.col("owners") <= MAX_OWNERS
    kind = F.get(F.array(*[F.lit(k.name) for k in KINDS]), F.col("s.rank"))
    span = F.struct("s.start", "s.rank", "s.end", kind.alias("kind"), "s.value", "owners", "repositories", live.alias("live"))
    kept = F.when(live | (F.col("s.rank") < len(BASE_KINDS)), span)
    grouped = counted.groupBy("row").agg(F.first("doc").alias("doc"), F.array_sort(F.collect_list(kept)).alias("spans"))
    empty = found.where(F.size("spans") == 0).select(
        "doc", F.array().cast(grouped.schema["spans"].dataType).alias("spans"))
    return grouped.select("doc", "spans").union(empty)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets.  Each source stands as an owner, and its texts in one language as a repository."""
    docs = documents(spark, tables_dir, "doc_id", "source", "lang", "text")
    found = scan(docs, F.col("source"), F.struct("source", "lang"))
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long")

    def of_kind(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")

    return found.select(
        "doc.doc_id",
        *[of_kind(kind.name) for kind in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        live.alias("n_live"),
        (F.size("spans") - live).alias("n_examples"),
    )
