"""Token ids as flat binary files that training jobs memory-map.

A folder holds, for every part:

- ``<part>.ids``: the token ids of its documents one after another, as unsigned
  16-bit or 32-bit little-endian integers, whichever the vocabulary needs;
- ``<part>.offsets``: unsigned 64-bit integers, where each document starts in the
  part and, last, where the part ends;
- ``<part>.docs``: the documents' ids as signed 64-bit integers.

``index.json`` names the parts in order, with the number of documents and ids
before each: prefix sums over the parts.  Documents lie in ascending id order.

Tasks write files of their own name, and the index lists only those of tasks that
ended well, so retries leave no trace in the data.  Files go through Arrow's file
systems: shared folders, HDFS or object stores.

Null and empty texts hold the end id only.  A null document id comes first and is
stored as the smallest integer.  Repeated ids are written one by one.  An empty
table gives an index without parts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from idsift.llm.shared import documents
from idsift.llm.word_memo import WordMemo
from idsift.llm.word_parts import LETTERS, LOWER, SpacedParts, ids_by_part
from idsift.session import scratch_path, ship_package

NULL_ID = -(1 << 63)
# Texts that a worker splits into words at a time.
TEXTS_AT_A_TIME = 1024
# Encoded parts of words that an idle worker keeps, at about 200 bytes each.
REMEMBERED_PARTS = 200_000
# Stands between words that are encoded together, so many at a time.
MARK = "\x01"
WORDS_AT_A_TIME = 20
LETTERS_AT_A_TIME = 80


class TextEncoder:
    """Encodes whole texts with a ``tokenizers`` vocabulary, each distinct part of a word once.

    Where the vocabulary drops white space, a text's ids are those of its words one
    after another, and their parts are remembered.  Other vocabularies encode whole texts."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.only_letters = re.compile(f"[{LOWER} ]+").fullmatch
        self.plain, self.symbols = None, {}
        apart = self._encode(["of", "the", "'s", "2"])
        self.by_word = self._encode(["of the  's\n2"])[0] == b"".join(apart)
        self.mark = self._encode([MARK])[0]
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced = SpacedParts(self._encode, special)
        self.memo = WordMemo(self._encode_parts, REMEMBERED_PARTS)
        end = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        if end and self.by_word and not any(map(self.only_letters, special)):
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[number for token, number in vocabulary.items() if token.endswith(end)]] = True
            self._skip_rules()

    def _skip_rules(self) -> None:
        """Merge lower-case letters at once if the vocabulary's rules only put a symbol in the place of each."""
        normalizer, rules = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer

        def split(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in rules.pre_tokenize_str(text)] if rules else [text]

        letters = "".join(filter(self.only_letters, LETTERS))
        symbols = {ord(letter): "".join(split(letter)) for letter in letters}
        if split(letters) == [letters.translate(symbols)]:
            self.symbols, self.plain = symbols, Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = WhitespaceSplit()

    def _encode(self, texts: list[str]) -> list[bytes]:
        tokenizer = self.tokenizer
        if self.plain and all(map(self.only_letters, texts)):
            tokenizer, texts = self.plain, [text.translate(self.symbols) for text in texts]
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in found]

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """The ids of every word.  One text of many words takes the library less time than many texts."""
        groups = [words[at : at + WORDS_AT_A_TIME] for at in range(0, len(words), WORDS_AT_A_TIME)]
        found, size = [], self.dtype.itemsize
        for group, data in zip(groups, self._encode([f" {MARK} ".join([*group, ""]) for group in groups])):
            ends = (np.flatnonzero(np.frombuffer(data, self.dtype) == np.frombuffer(self.mark, self.dtype)[0]) * size).tolist()
            if len(ends) == len(group):
                found += [data[start:end] for start, end in zip([0, *(end + size for end in ends)], ends)]
            else:  # a word holds the mark, or the vocabulary has no id of its own for it
                found += self._encode(group)
        return found

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """The ids of words of lower-case letters, which need no mark: each ends with the one token that ends a word."""
        data = b"".join(self._encode([" ".join(words[at : at + LETTERS_AT_A_TIME]) for at in range(0, len(words), LETTERS_AT_A_TIME)]))
        ends = ((np.flatnonzero(self.ends_word[np.frombuffer(data, self.dtype)]) + 1) * self.dtype.itemsize).tolist()
        if len(ends) != len(words):  # the vocabulary lacks a letter
            return self._encode(words)
        return [data[start:end] for start, end in zip([0, *ends], ends)]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        letters = [part for part in parts if part and self.only_letters(part)] if self.plain else []
        ids = dict(zip(letters, self._encode_letters(letters)))
        others = [part for part in parts if part not in ids]
        ids.update(zip(others, self._encode_together(others)))
        return [ids[part] for part in parts]

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text starts and, last, where they end."""
        if not self.by_word:
            found = self._encode(texts.to_pylist())
            sizes = np.array([len(one) for one in found], np.int64) // self.dtype.itemsize
            return np.frombuffer(b"".join(found), self.dtype), np.append(0, np.cumsum(sizes))
        return ids_by_part(texts, self.spaced, self.memo, self.dtype)

    def encode(self, texts: list[str]) -> list[bytes]:
        ids, edges = self.encode_column(pa.array(texts, pa.string()))
        return [ids[start:end].tobytes() for start, end in zip(edges, edges[1:])]


_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(definition: str) -> TextEncoder:
    """The worker's encoder for a vocabulary, kept between tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _ENCODERS:
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write the files to ``folder``, which must be new."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(definition.value)
        number = TaskContext.get().partitionId()
        part = f"part-{number:06d}-{uuid.uuid4().hex[:12]}"
        out, path = fs.FileSystem.from_uri(folder)
        lengths, ids = [np.zeros(1, np.uint64)], []
        with out.open_output_stream(f"{path}/{part}.ids") as file:
            for batch in batches:
                ids.append(np.array(batch.column("id"), np.int64))
                for at in range(0, len(batch), TEXTS_AT_A_TIME):
                    encoded, edges = encoder.encode_column(batch.column("text").slice(at, TEXTS_AT_A_TIME))
                    file.write(np.insert(encoded, edges[1:], end_id).tobytes())
                    lengths.append((np.diff(edges) + 1).astype(np.uint64))
                del batch  # before the next one comes
        pa.default_memory_pool().release_unused()  # an idle worker would keep it from the next job
        if not ids:
            out.delete_file(f"{path}/{part}.ids")
            return
        offsets = np.cumsum(np.concatenate(lengths), dtype=np.uint64)
        for kind, values in (("offsets", offsets), ("docs", np.concatenate(ids))):
            with out.open_output_stream(f"{path}/{part}.{kind}") as file:
                file.write(values.astype(values.dtype.newbyteorder("<")).tobytes())
        yield pa.RecordBatch.from_pydict({"number": pa.array([number], pa.int32()), "part": [part], "n_docs": [len(offsets) - 1],
                                          "n_ids": [int(offsets[-1])], "dtype": [encoder.dtype.str]})

    key = F.coalesce(F.col(f"`{id_column}`").cast("long"), F.lit(NULL_ID)).alias("id")
    texts = docs.select(key, F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = texts.repartitionByRange(parts, "id").sortWithinPartitions("id")
    written = ordered.mapInArrow(write_part, "number int, part string, n_docs long, n_ids long, dtype string")
    index, n_docs, n_ids = [], 0, 0
    for row in sorted(written.collect()):  # one row per part
        index.append({"part": row.part, "dtype": row.dtype, "docs_before": n_docs, "ids_before": n_ids})
        n_docs, n_ids = n_docs + row.n_docs, n_ids + row.n_ids
    with store.open_output_stream(f"{root}/index.json") as file:
        file.write(json.dumps({"n_docs": n_docs, "n_ids": n_ids, "parts": index}).encode())


def mapped(store: fs.FileSystem, path: str, dtype: str) -> np.ndarray:
    """A file's integers: memory-mapped on a mounted file system, else read."""
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.frombuffer(pa.memory_map(path).read_buffer(), dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a token folder: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it.  The checksum is that of the
    ids as unsigned 32-bit little-endian integers, whatever width the files have."""
    ship_package(spark)
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/index.json") as file:
        parts = json.loads(file.read())["parts"]

    def read_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        source, path = fs.FileSystem.from_uri(folder)
        for number in (n for batch in batches for n in batch["id"]):
            part = parts[number]
            ids, offsets, docs = (mapped(source, f"{path}/{part['part']}.{kind}", dtype)
                                  for kind, dtype in (("ids", part["dtype"]), ("offsets", "<u8"), ("docs", "<i8")))
            offsets = offsets.astype(np.int64)
            for at in range(0, len(docs), 10_000):
                edges = offsets[at : at + 10_001]
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(edges, edges[1:])]
                yield pd.DataFrame({"doc_id": docs[at : at + 10_000], "start": part["ids_before"] + edges[:-1],
                                    "n_tokens": np.diff(edges), "ids_crc32": sums})

    read = spark.range(0, len(parts), 1, max(1, len(parts))).mapInPandas(
        read_part, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return read.withColumn("doc_id", F.when(F.col("doc_id") != NULL_ID, F.col("doc_id")))


def token_files_of(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Write ``docs`` to a fresh token folder under the shared checkpoint folder, and read it back.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "token-files")
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(docs, folder, tokenizer_file, end_id)
    return read_token_files(spark, folder)


def token_files_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the token files written from the table."""
    return token_files_of(documents(spark, tables_dir, "doc_id", "text"))
