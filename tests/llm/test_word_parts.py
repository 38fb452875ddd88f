"""Words encoded by their parts, against the tokenizers library."""

from __future__ import annotations

import os
import random

import pyarrow as pa

from idsift.llm.merge_automaton import WordEncoder
from idsift.llm.token_files import TextEncoder


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_any_punctuation_and_case_gives_the_ids_of_the_library():
    encoder, automaton, rng = TextEncoder(definition()), WordEncoder(definition()), random.Random(1)
    parts = ["of", "Stone", "ÉÊÀne", "straße", "ÿ", "İx", "Åx", "é", "x1", "'s", "it's", ".", ",", "%%%", "(", "\x01", "<|", "|>", "<|endoftext|>", "_", "“", "日"]
    texts = [" ".join("".join(rng.choices(parts, k=rng.randrange(1, 5))) for _ in range(30)) for _ in range(300)]
    expected = [ids.ids for ids in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [memoryview(ids).cast("H").tolist() for ids in encoder.encode(texts)] == expected
    assert [memoryview(automaton.encode(text)).cast("I").tolist() for text in texts] == expected


def test_words_that_differ_in_punctuation_and_case_are_encoded_once():
    encoder, asked = TextEncoder(definition()), []
    encode = encoder._encode
    encoder._encode = lambda texts: asked.extend(texts) or encode(texts)
    encoder.encode(["Harbour harbour, (harbour) HARBOUR. harbour?!"])
    assert "".join(asked).lower().count("harbour") == 1


def test_words_joined_by_punctuation_are_encoded_once():
    encoder, asked = TextEncoder(definition()), []
    encode = encoder._encode
    encoder._encode = lambda texts: asked.extend(texts) or encode(texts)
    encoder.encode(["harbour-master/harbour\nHarbour=2 3.14-harbour."])
    assert "".join(asked).lower().count("harbour") == 1


def test_columns_of_texts_give_the_ids_of_the_library():
    encoder, rng = TextEncoder(definition()), random.Random(2)
    parts = ["harbour", "Ö", "é", "Σ", "2", "3.14", "-", "≠", "'s", ".'", "\n", " ", "\t", "<|ENDOFTEXT|>", "<|endoftext|>", " ", "ª", "µ"]
    texts = ["", *["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)], ""]
    ids, edges = encoder.encode_column(pa.array(texts))
    expected = [found.ids for found in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids[start:end].tolist() for start, end in zip(edges, edges[1:])] == expected
