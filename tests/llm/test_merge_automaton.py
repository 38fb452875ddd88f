"""The merge automaton against merges applied one by one, and against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from idsift.llm import merge_automaton
from idsift.llm.merge_automaton import MergeAutomaton


def merged(word: str, merges: list[tuple[str, str]]) -> list[str]:
    """The word after each merge has been applied wherever it fits, from left to right."""
    tokens = list(word)
    for left, right in merges:
        at = 0
        while at < len(tokens) - 1:
            if (tokens[at], tokens[at + 1]) == (left, right):
                tokens[at : at + 2] = [left + right]
            at += 1
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_paths_are_what_the_merges_leave(seed):
    rng = random.Random(seed)
    tokens, merges = list("abc"), []
    while len(merges) < 25:
        pair = (rng.choice(tokens), rng.choice(tokens))
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    automaton = MergeAutomaton({token: n for n, token in enumerate(tokens)}, merges)
    for word in ["", "a" * 9, *("".join(rng.choices("abc", k=rng.randrange(1, 14))) for _ in range(200))]:
        assert [tokens[n] for n in automaton.encode(word)] == merged(word, merges)


def test_two_merges_to_one_token_are_refused():
    ids = {token: n for n, token in enumerate(["a", "aa", "aaa"])}
    with pytest.raises(ValueError):
        MergeAutomaton(ids, [("a", "a"), ("aa", "a"), ("a", "aa")])


def test_texts_are_encoded_and_decoded_as_by_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(3)
    letters = [*"abcdefgh ij klmnop's 'LL 12 .,;!?\t\n\r\x00\x1c ΣςİßÀ́ 가日。½Ⅳﬁ😀‍\u0085 ", "<|endoftext|>", "</w>"]
    texts = [None, "", " \n ", "no-white-space" * 2000, *("".join(rng.choices(letters, k=60)) for _ in range(300))]
    docs = spark.createDataFrame([(i % 50, t, b"x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids binary, `a.b` string")
    encoded = merge_automaton.with_token_ids(docs, path)
    rows = merge_automaton.with_decoded_text(encoded, path).collect()
    assert len(rows) == len(texts) and rows[0].asDict()["a.b"] == "y"
    for row in rows:
        expected = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == library.decode(expected, skip_special_tokens=False)
    assert merge_automaton.with_token_ids(docs.limit(0), path).count() == 0
