"""Byte-pair encoding with a deterministic automaton compiled from the merges.

The automaton reads tokens.  It accepts exactly the sequences that the merges, applied
in their order, leave of some word, so each word spells one path.  It starts with all
symbols in any order.  Every merge then adds a gadget:

- its new token leads to the same successors as its right part did until then;
- its right part, and whatever is later merged onto that, may no longer follow its left part.

Tokens are numbered so that what a gadget forbids is one stretch of numbers.  A state is
therefore a row of bits, and a transition is a look-up in it.  A word is encoded by the
transitions along its letters; a text is decoded by the labels of its tokens' arcs.

Splitting texts into words is left to the vocabulary's own rules.  They must drop white
space, and every merge must make a token of its own.

Null texts are empty and have no tokens.  Texts without white space are encoded whole.
Special strings in a text become their tokens, as the vocabulary has it.  Each row is
encoded on its own, so repeated rows and null ids are allowed, and empty tables give
empty results.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator, Sequence
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from idsift.llm.shared import documents
from idsift.llm.word_memo import WordMemo
from idsift.llm.word_parts import SpacedParts, ids_by_part
from idsift.session import ship_package

# Encoded parts of words that a worker remembers.
REMEMBERED_PARTS = 200_000
# Texts or ids that a worker turns over at a time, unless a single one is larger.
BYTES_AT_A_TIME = 2 << 20
IDS = np.dtype("<u4")


class MergeAutomaton:
    """The automaton of a merge list.  ``end`` marks the last symbol of a word."""

    def __init__(self, ids: dict[str, int], merges: Sequence[tuple[str, str]], end: str = ""):
        made = [left + right for left, right in merges]
        if len({*made}) < len(made):
            raise ValueError("two merges make the same token")
        self.end = end
        symbols = sorted(ids.keys() - set(made), key=ids.get)
        # Tokens that begin with a token, over any number of merges, and itself.
        size = dict.fromkeys(ids, 1)
        for token, (left, _) in zip(reversed(made), reversed(merges)):
            size[left] += size[token]
        # A token stands behind all those, and they in the order of their merges; ``free`` is the next one's place.
        free, place, at = {}, {}, 0
        for symbol in symbols:
            free[symbol], at = at, at + size[symbol]
            place[symbol] = at - 1
        barred = dict.fromkeys(symbols, 0)  # bits of the tokens that may not follow
        reached = set(symbols)
        for token, (left, right) in zip(made, merges):
            barred[token] = barred[right]
            # Earlier merges may keep both parts from ever meeting.
            if left in reached and right in reached and not barred[left] >> place[right] & 1:
                reached.add(token)
                barred[left] |= (2 << place[right]) - (1 << free[right])
            free[token], free[left] = free[left], free[left] + size[token]
            place[token] = free[left] - 1
        del free, size
        width = len(ids) // 8 + 1
        self.start = bytes(width)
        rows = self._rows({token: barred.pop(token) for token in made + symbols if token in reached}, width)
        self.arcs: dict = {}
        for token, number in ids.items():
            if token not in reached:
                continue
            last = bool(end) and token.endswith(end)
            state = self.start if last else rows[token]
            *before, symbol = self.symbols(token.removesuffix(end), last)
            node = self.arcs
            for earlier in before:
                node = node.setdefault(earlier, [{}, None])[0]
            node.setdefault(symbol, [{}, None])[1] = (number, state, place[token] >> 3, 1 << (place[token] & 7))

    @staticmethod
    def _rows(barred: dict[str, int], width: int) -> dict[str, bytes]:
        """Every token's bits as bytes.  Equal ones are one object, and the numbers go as their bytes come."""
        alike: dict[int, list[str]] = {}
        while barred:
            token, bits = barred.popitem()
            alike.setdefault(bits, []).append(token)
        rows = {}
        while alike:
            bits, tokens = alike.popitem()
            rows |= dict.fromkeys(tokens, bits.to_bytes(width, "little"))
        return rows

    def symbols(self, word: str, ended: bool = True) -> list[str]:
        return [*word[:-1], word[-1] + self.end] if word and ended else list(word)

    def encode(self, word: str) -> list[int]:
        """The ids along the word's path.

        At each position the longest token that may follow is tried first.  Every beginning
        of the word has one path, so a position that led nowhere is never tried again."""
        symbols = self.symbols(word)
        n, arcs, tried = len(symbols), self.arcs, set()
        open_ = [((), 0, self.start)]  # the path so far as (path before, id), position, state
        while open_:
            path, begin, state = open_.pop()
            if begin == n:
                break
            if begin in tried:
                continue
            tried.add(begin)
            node, at = arcs, begin
            while at < n and (step := node.get(symbols[at])):
                node, arc = step
                at += 1
                if arc:
                    number, following, byte, bit = arc
                    if not state[byte] & bit:
                        open_.append(((path, number), at, following))
        ids = []
        while path:
            path, number = path
            ids.append(number)
        return ids[::-1]


class WordEncoder:
    """Encodes texts word by word with a ``tokenizers`` vocabulary's merges."""

    def __init__(self, definition: str):
        rules, model = Tokenizer.from_str(definition), json.loads(definition)["model"]
        if [piece.strip() for piece, _ in rules.pre_tokenizer.pre_tokenize_str("a b")] != ["a", "b"]:
            raise ValueError("the vocabulary's words hold white space")
        self.normalize, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        # Rules that keep the alphabet in one piece keep every run of its letters.
        self.letters_together = [piece for piece, _ in self.split(ascii_lowercase)] == [ascii_lowercase]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {token.content: number for number, token in rules.get_added_tokens_decoder().items()}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.spaced = SpacedParts(self._encode_words, self.special)
        self.memo = WordMemo(self._encode_words, REMEMBERED_PARTS)

    def _encode_words(self, words: list[str]) -> list[bytes]:
        joined = " ".join(words)
        plain = self.normalize(joined).split(" ") if not (self.specials and self.specials.search(joined)) else []
        if len(plain) != len(words):  # special strings, empty words or other white space
            return [self._packed(self._encode_word(word)) for word in words]
        encode, split, together = self.automaton.encode, self.split, self.letters_together
        return [self._packed(encode(word) if together and word.isascii() and word.isalpha()
                             else [n for piece, _ in split(word) for n in encode(piece)]) for word in plain]

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for part in self.specials.split(word) if self.specials else [word]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for piece, _ in self.split(self.normalize(part)):
                    ids += self.automaton.encode(piece)
        return ids

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """Every text's ids as unsigned 32-bit little-endian integers."""
        ids, edges = ids_by_part(texts, self.spaced, self.memo, IDS)
        return pa.array([ids[start:end].tobytes() for start, end in zip(edges, edges[1:])], pa.binary())

    def encode(self, text: str) -> bytes:
        return self.encode_column(pa.array([text]))[0].as_py()


_ENCODERS: dict[str, WordEncoder] = {}
_LABELS: dict[str, pa.Array] = {}


def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a vocabulary, compiled once."""
    if definition not in _ENCODERS:
        _ENCODERS[definition] = WordEncoder(definition)
    return _ENCODERS[definition]


def arc_labels(definition: str) -> pa.Array:
    """What each id stands for, special tokens included, at the id's place."""
    if definition not in _LABELS:
        vocabulary = Tokenizer.from_str(definition).get_vocab(with_added_tokens=True)
        labels = {number: token for token, number in vocabulary.items()}
        _LABELS[definition] = pa.array([labels.get(number) for number in range(max(labels, default=-1) + 1)], pa.string())
    return _LABELS[definition]


def decode_column(labels: pa.Array, packed: pa.Array) -> pa.Array:
    """The labels of every row's ids, parted by spaces."""
    ends = np.append(0, np.cumsum(pc.binary_length(packed).to_numpy(), dtype=np.int64)) // IDS.itemsize
    ids = np.frombuffer(b"".join(packed.to_pylist()), IDS)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), labels.take(pa.array(ids))), " ")


def _in_small_parts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of all batches, a few megabytes at a time, so that their results leave the worker early."""
    for batch in batches:
        full = np.cumsum(pc.binary_length(batch).to_numpy(), dtype=np.int64) // BYTES_AT_A_TIME
        edges = [0, *(np.flatnonzero(np.diff(full)) + 1).tolist(), len(batch)]
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)
        del batch  # before the next one comes


def _definition(spark: SparkSession, tokenizer_file: str):
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def with_token_ids(docs: DataFrame, tokenizer_file: str, text_column: str = "text", name: str = "ids") -> DataFrame:
    """Add every whole text's ids, packed as unsigned 32-bit little-endian integers."""
    definition = _definition(docs.sparkSession, tokenizer_file)

    @F.arrow_udf(T.BinaryType())
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = word_encoder(definition.value)
        yield from map(encoder.encode_column, _in_small_parts(batches))

    # Else Spark would encode again for every step that reads the ids.
    encode = encode.asNondeterministic()
    return docs.withColumn(name, encode(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))))


def with_decoded_text(encoded: DataFrame, tokenizer_file: str, ids_column: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the tokens' labels, parted by spaces, which is how a vocabulary without a decoder joins them."""
    definition = _definition(encoded.sparkSession, tokenizer_file)

    @F.arrow_udf(T.StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        labels = arc_labels(definition.value)
        for part in _in_small_parts(batches):
            yield decode_column(labels, part)

    return encoded.withColumn(name, decode(F.col(f"`{ids_column}`")))


def token_digests_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them.

    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = with_token_ids(documents(spark, tables_dir, "doc_id", "text"), tokenizer_file).select("doc_id", "ids")
    return with_decoded_text(encoded, tokenizer_file).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
