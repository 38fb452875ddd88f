"""What the corpus stages keep and drop.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from idsift.llm import decontamination, line_quality, simhash_dedup

SCHEMA = "doc_id long, text string, cut string, spans int, doc string, `a.b` string, N_CHARS int"


def prose(seed: int, n_words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(['river', 'stone', 'light', 'house'])}{rng.randrange(10**6)}" for _ in range(n_words))


def table(spark, *texts):
    return spark.createDataFrame([(i, text, "c", 1, "d", "ab", -1) for i, text in texts], SCHEMA)


def test_clean_texts_keep_their_blank_lines(spark):
    spaced = "\n\n".join([prose(1)] + ["\n" * 400] + [prose(2)])
    mixed = f"{prose(3)}\n\nHome | About | News | Contact\n\n{prose(4)}"
    kept = {r.doc_id: r for r in line_quality.keep_clean(table(spark, (1, spaced), (2, mixed), (3, None), (4, ""))).collect()}
    assert {i: r.text for i, r in kept.items()} == {1: spaced, 2: f"{prose(3)}\n\n\n{prose(4)}"}
    assert kept[2]["a.b"] == "ab" and kept[2].N_CHARS == len(kept[2].text)


def test_texts_that_are_mostly_failing_lines_are_rejected(spark):
    menu = "\n".join(["Home | About | News | Contact | Terms of use"] * 30)
    assert line_quality.keep_clean(table(spark, (1, f"{prose(5, 60)}\n{menu}"))).count() == 0


def test_unrelated_texts_with_one_id_both_stay(spark):
    rows = [(1, prose(6)), (1, prose(7)), (None, prose(8)), (None, prose(8)), (5, prose(8)), (7, prose(9)), (7, prose(9)), (None, None), (None, "")]
    kept = simhash_dedup.keep_one_of_each_group(table(spark, *rows)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted(
        [(0, ""), (1, prose(6)), (1, prose(7)), (5, prose(8)), (7, prose(9))])


def test_planted_test_passages_are_cut_out(spark):
    item = prose(10, 25)
    docs = table(spark, (1, f"{prose(11)}\n\n{item.upper()} {prose(12)}"), (2, prose(13)), (3, item), (4, None))
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    kept = {r.doc_id: r.text for r in decontamination.remove_contamination(docs, items).collect()}
    assert kept == {1: f"{prose(11)}\n\n {prose(12)}", 2: prose(13), 4: None}


@pytest.mark.parametrize("stage", [line_quality.keep_clean, simhash_dedup.keep_one_of_each_group])
def test_stages_keep_the_columns(spark, stage):
    docs = table(spark, (1, prose(14)))
    assert stage(docs).dtypes == docs.dtypes and stage(docs.where(F.lit(False))).count() == 0
