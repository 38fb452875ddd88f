"""Benchmark decontamination with a suffix automaton over the test items.

All test items go into one generalised suffix automaton of words.  A document's
words are streamed through it; at each word the automaton knows the longest run of
words, ending there, that also stands in some item.  Where that run reaches the
window length, the window's words are hit and the items that hold it are noted.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with A
to Z lower-cased.  An item shorter than the window counts as a window of its own.
Null texts have no words.  Repeated items are noted each under its own id, and a
null item id reads as an empty one.  Empty tables give empty results, or documents
without hits where only the items are missing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idsift.llm.shared import bound, documents, stored, utf8, with_new_text
from idsift.session import ship_package

WINDOW_WORDS = 10
# A document that is hit in more than this share of its words is dropped.
MAX_COVERAGE = 0.5
# Item words in one automaton, which takes about 0.5 KB of memory a word.
BLOCK_WORDS = 200_000

_SEPARATORS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_SEPARATORS).split()


class PhraseAutomaton:
    """Suffix automaton of the items' words, with the items that hold each window."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.moves: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min((min(window, len(words)) for _, words in items), default=0)
        self.windows = self._windows_by_state(items, window)

    def _state(self, length: int, link: int, moves: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(moves)
        return len(self.length) - 1

    def _split(self, source: int, word: bytes) -> int:
        """The state of ``source`` plus ``word`` alone, cut out of a longer one where needed."""
        target = self.moves[source][word]
        if self.length[target] == self.length[source] + 1:
            return target
        copy = self._state(self.length[source] + 1, self.link[target], dict(self.moves[target]))
        self.link[target] = copy
        while source != -1 and self.moves[source].get(word) == target:
            self.moves[source][word] = copy
            source = self.link[source]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last != -1 and word not in self.moves[last]:
            self.moves[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def _windows_by_state(self, items, window: int) -> list[list[tuple[int, frozenset[str]]]]:
        """For each state, (size, items) of every window that its runs end with."""
        holders: dict[tuple[int, int], set[str]] = {}
        for name, words in items:
            size = min(window, len(words))
            for _, state, matched in self.matches(words):
                if matched >= size:
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    holders.setdefault((state, size), set()).add(name)
        own: dict[int, list[tuple[int, frozenset[str]]]] = {}
        for (state, size), names in holders.items():
            own.setdefault(state, []).append((size, frozenset(names)))
        found: list[list[tuple[int, frozenset[str]]]] = [[] for _ in self.length]
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            inherited = found[self.link[state]]
            found[state] = inherited + own[state] if state in own else inherited
        return found

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(position, state, length) of the longest run that ends at each word."""
        state = matched = 0
        for at, word in enumerate(words):
            while state and word not in self.moves[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.moves[state]:
                state, matched = self.moves[state][word], matched + 1
            yield at, state, matched

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans [start, end) of hit words, in order, and the items whose windows occur.

        Only stretches of words that all occur in some item can hold a window."""
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        if not self.shortest:
            return spans, items
        known = bytes(map(self.moves[0].__contains__, words))
        for stretch in re.finditer(b"\x01{%d,}" % self.shortest, known):
            for at, state, matched in self.matches(words[stretch.start() : stretch.end()]):
                for size, names in self.windows[state]:
                    if size <= matched:
                        items |= names
                        end = stretch.start() + at + 1
                        start = end - size
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, end))
        return spans, items


def _item_blocks(items: DataFrame, id_column: str, text_column: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of at most ``BLOCK_WORDS`` words, or of one longer item."""
    rows = items.select(F.coalesce(F.col(f"`{id_column}`").cast("string"), F.lit("")).alias("name"),
                        utf8(F.col(f"`{text_column}`")).alias("text"))
    block, size = [], 0
    for row in rows.toLocalIterator():
        words = words_of(bytes(row.text))
        if block and size + len(words) > BLOCK_WORDS:
            yield block
            block, size = [], 0
        block.append((row.name, words))
        size += len(words)
    yield block


def _matcher(automaton: Broadcast):
    @F.pandas_udf("n_words long, spans array<struct<start:int,end:int>>, items array<string>")
    def match(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            words = words_of(text)
            spans, items = automaton.value.scan(words)
            found.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted(items)))
        return pd.DataFrame(found, columns=["n_words", "spans", "items"])

    return match


def _merged(spans: Column) -> Column:
    """Overlapping and touching spans as one; the input is sorted."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        rest = F.slice(done, 1, F.size(done) - 1)
        joined = F.when(span["start"] <= last["end"], F.concat(rest, F.array(longer)))
        return F.when(F.size(done) == 0, F.array(span)).otherwise(F.coalesce(joined, F.concat(done, F.array(span))))

    return F.aggregate(spans, empty, add)


def find_contamination(docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``doc`` (its columns), ``n_words``, ``spans`` of hit words and ``items``.

    An automaton stands on every executor, so its size is bounded: more items than
    one block holds are matched block by block, with a stored table between."""
    spark = docs.sparkSession
    ship_package(spark)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    frame = docs.select(row, utf8(F.col(f"`{text_column}`")).alias("text"))
    blocks = 0
    for block in _item_blocks(items, item_id, item_text):
        match = _matcher(spark.sparkContext.broadcast(PhraseAutomaton(block, window)))
        if blocks:
            frame = stored(frame, "decontamination").withColumn("new", match("text"))
            frame = frame.select("doc", "text", F.struct(
                "new.n_words",
                bound(F.array_sort(F.concat("found.spans", "new.spans")), _merged).alias("spans"),
                F.array_sort(F.array_union("found.items", "new.items")).alias("items"),
            ).alias("found"))
        else:
            frame = frame.withColumn("found", match("text"))
        blocks += 1
    return frame.select("doc", "found.*")


def _without_spans(text: str, spans: list) -> str:
    """``text`` without the words of ``spans``; what stood around them stays."""
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data)]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : places[span["start"]][0]])
        at = places[span["end"] - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_contamination(docs: DataFrame, items: DataFrame, text_column: str = "text",
                         max_coverage: float = MAX_COVERAGE, **options) -> DataFrame:
    """The documents without the passages they share with test items.

    A document loses its hit words; one hit in more than ``max_coverage`` of its
    words is dropped whole.  Documents without hits are unchanged."""
    found = find_contamination(docs, items, text_column, **options)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without_spans(t, s) if len(s) else t for t, s in zip(texts, spans)], dtype=object)

    hit = F.aggregate("spans", F.lit(0), lambda n, span: n + span["end"] - span["start"])
    text = F.col("doc")[text_column]
    kept = found.where(hit <= F.col("n_words") * max_coverage).withColumn("cut", cut(text, "spans"))
    return with_new_text(kept, text_column, F.col("cut"))


def contamination_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the number of its words that stand in test items, and those items."""
    items = spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet")
    found = find_contamination(documents(spark, tables_dir, "doc_id", "text"), items)
    hit = F.aggregate("spans", F.lit(0), lambda n, span: n + span["end"] - span["start"]).cast("long")
    return found.select(
        "doc.doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )
