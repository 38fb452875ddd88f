"""Exact token counts of a SentencePiece vocabulary, mostly by looking words up.

No piece of a suitable vocabulary reaches over the start of a word or a line break,
so a text's tokens are those of its words one after another.  Which vocabulary
strings encode alone as one token is proved once, from the vocabulary itself; words
among them count one.  Only other words are merged, each distinct one once as long
as a worker remembers it.

Null texts are empty and have no tokens.  Each row is counted on its own, so
repeated rows and null ids are allowed, and empty tables give empty results.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from idsift.llm.shared import documents
from idsift.llm.word_memo import WordMemo
from idsift.session import ship_package

MAX_TOKENS = 4096
# A word with the spaces or the line break before it; the marker stands for a space.
_WORD = re.compile(r"\n[^ \n]*| +[^ \n]*")
_SPACE = "▁"


class TokenCounter:
    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())
                  if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        within = [p for p in pieces if "\n" in p or _SPACE in p.lstrip(_SPACE)]
        plain = self.model.encode(" a  b\n Å ") == self.model.encode(" a  b\n Å ".replace(" ", _SPACE))
        self.by_word = not within and plain and self.model.encode("\n a  \n", out_type=str)[:1] == [_SPACE]
        self.whole = self._whole_tokens(pieces) if self.by_word else {}
        self.memo = WordMemo(self._merged)

    def _merged(self, words: list[str]) -> list[int]:
        """Tokens of each word.  A line break before it parts it from the leading space that the model adds."""
        return [len(ids) - 2 for ids in self.model.encode(["\n" + word for word in words], num_threads=1)]

    def _whole_tokens(self, pieces: list[str]) -> dict[str, int]:
        """The vocabulary's words that encode as one token."""
        words = [word for p in pieces if _WORD.fullmatch(word := p.replace(_SPACE, " "))]
        return {word: 1 for word, n in zip(words, self._merged(words)) if n == 1}

    def count(self, text: str) -> int:
        if not self.by_word:
            return len(self.model.encode(text, num_threads=1))
        if not text:
            return 0
        words = Counter(_WORD.findall(" " + text.replace(_SPACE, " ")))
        merged = words.keys() - self.whole.keys()
        tokens = self.memo.values_of(merged)
        return words.total() + sum(words[word] * (tokens[word] - 1) for word in merged)


_COUNTERS: dict[str, TokenCounter] = {}


def token_counter(model: bytes) -> TokenCounter:
    """The worker's counter for a vocabulary, kept between tasks."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _COUNTERS:
        _COUNTERS[key] = TokenCounter(model)
    return _COUNTERS[key]


def with_token_counts(docs: DataFrame, model_file: str, text_column: str = "text", name: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text, without begin or end tokens."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(token_counter(model.value).count)

    return docs.withColumn(name, count(F.coalesce(F.col(f"`{text_column}`"), F.lit(""))))


def token_counts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``MAX_TOKENS``.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = with_token_counts(documents(spark, tables_dir, "doc_id", "text"), model_file)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return counted.select("doc_id", n_bytes, "n_tokens", (F.col("n_tokens") > MAX_TOKENS).alias("over_limit"))
