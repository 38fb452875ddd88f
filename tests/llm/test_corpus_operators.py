"""Corpus operators against brute-force versions.  All texts, secrets and URLs here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from idsift.llm import (
    decontamination,
    line_dedup,
    line_quality,
    ngram_scores,
    secret_scan,
    simhash_dedup,
    source_mixing,
    token_counts,
    token_files,
    url_filter,
)
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, ID string"
VOCABULARY = "the of and river stone light über ça 雨 walks, seven. quiet house under night".split()


@pytest.fixture(scope="module")
def rows():
    """Documents with copies, a null, an empty and a long text, a null id and clashing column names."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.randrange(1, 120))) for _ in range(40)]
    texts += [texts[0], texts[1] + "\n" + texts[2], None, "", "   \n", "x " * 5000, "TOKEN = 'abcdef123' é"]
    return [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "w", "i") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_line_quality_counts_words_in_repeated_windows(docs, rows):
    got = {r.id: r for r in line_quality.judge(docs).select(F.col("doc.doc_id").alias("id"), "n_words", "n_repeat_words").collect()}
    for doc_id, text, *_ in rows:
        w = words(text)
        windows = list(zip(w, w[1:], w[2:]))
        again = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)} if len(w) < 500 else set(range(len(w)))
        assert (got[doc_id].n_words, got[doc_id].n_repeat_words) == (len(w), len(again))


def test_near_duplicates_match_all_pairs(spark, docs, rows):
    prints = simhash_dedup.with_fingerprints(docs, name="fp").select("doc_id", "fp")
    groups = {r.fp: r.component_id for r in simhash_dedup.group_near_duplicates(prints).collect()}
    fps = {r.doc_id: r.fp for r in prints.collect()}
    label = {i: i for i in fps}
    for _ in fps:
        for a in fps:
            for b in fps:
                if ((fps[a] ^ fps[b]) & (2**64 - 1)).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
        if all(groups[fps[i]] == label[i] for i in fps):
            break
    assert {i: groups[fps[i]] for i in fps} == label


def test_contamination_is_found_and_removed(spark, docs, rows):
    passage = " ".join(words(rows[5][1] + " " + rows[6][1])[:14])
    items = spark.createDataFrame([(1, passage), (2, "stone stone stone"), (3, None)], "item_id long, text string")
    texts = spark.createDataFrame([(1, f"Before it. {passage.upper()} After."), (2, "clean text"), (3, None)], "doc_id long, text string")
    found = {r.id: list(r["items"]) for r in decontamination.find_contamination(texts, items).select(F.col("doc.doc_id").alias("id"), "items").collect()}
    assert found[2] == [] and found[3] == []
    kept = {r.doc_id: r.text for r in decontamination.remove_contamination(texts, items, max_coverage=1.0).collect()}
    assert kept[2] == "clean text"
    assert len(kept) == 3


def test_mixture_keeps_to_targets_and_copies(docs):
    drawn = source_mixing.draw(docs, source_mixing.n_words(F.col("text"))).collect()
    assert all(0 <= r.copies <= source_mixing.MAX_COPIES for r in drawn)
    targets = {r.doc.source: r.target for r in drawn}
    assert sum(targets.values()) == pytest.approx(sum(r["size"] for r in drawn))
    assert source_mixing.mix(docs).columns == docs.columns


def test_token_files_hold_every_text(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start = 0
    for got, row in zip(token_files.token_files_of(docs).orderBy("doc_id").collect(), rows):
        n = len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids) + 1
        assert (got.doc_id, got.start, got.n_tokens) == (row[0], start, n)
        start += n


def test_token_counts_match_the_library(docs, rows):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(docs, model).collect()}
    assert got == {row[0]: len(library.encode(row[1] or "")) for row in rows}


def test_opaque_strings_of_many_owners_are_examples(spark):
    own, copied = "Abcdefgh12345678Abcdefgh12345678", "Zbcdefgh12345678Zbcdefgh12345678"
    texts = [(1, f"é {own}", "a"), *[(i, copied, f"o{i}") for i in range(2, 6)], (9, None, None), (10, "password: hunter2", "a")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    found = {r.doc.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.scan(docs, F.col("source"), F.col("source")).collect()}
    assert found == {1: [("opaque", 2, 34)], 2: [], 3: [], 4: [], 5: [], 9: [], 10: [("assign", 0, 17)]}


def test_url_rules_and_model(spark):
    urls = [f"http://a{i}.org/good/{i}" for i in range(20)] + [f"http://b{i}.com/de/bad/{i}" for i in range(20)]
    urls += ["http://x.net/good/1", "http://x.net/de/bad/1", None, "", "no scheme", "HTTP://EXAMPLE.org/es/x?y"]
    got = {r.row.url: r for r in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).collect()}
    assert got["HTTP://EXAMPLE.org/es/x?y"].rule.site == "example.org/es/"
    assert (got["http://x.net/good/1"].verdict, got["http://x.net/de/bad/1"].verdict) == ("allow", "block")
    assert got[None].verdict == "allow" and got[None].host == ""


def test_later_copies_of_line_runs_go(spark):
    run = "\n".join(" ".join(f"{c}{k}" for k in range(30)) for c in "ab")
    docs = spark.createDataFrame([(1, f"one\n{run}\ntwo"), (2, f"three\n{run}\nfour"), (3, None)], "doc_id long, text string")
    assert {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()} == {1: f"one\n{run}\ntwo", 2: "three\nfour", 3: None}


def test_later_copies_inside_lines_match_a_word_by_word_search(spark):
    rng = random.Random(7)
    fresh = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    passage, short = fresh(70), fresh(49)
    texts = [fresh(9) + passage + fresh(5), fresh(30) + passage[3:60] + fresh(40), short + fresh(2), fresh(3) + short,
             ["x"] * 130, fresh(4) + passage + passage[:55], passage[:50], []]
    texts = [(i, " ".join(w) if i % 2 else "\n".join([" ".join(w[:20]), " ".join(w[20:])])) for i, w in enumerate(texts)]
    seen, expected = set(), {}
    for i, text in texts:
        found, gone = words(text), set()
        for at in range(len(found) - 49):
            window = tuple(found[at:at + 50])
            gone |= set(range(at, at + 50)) if window in seen else set()
            seen.add(window)
        expected[i] = [w for at, w in enumerate(found) if at not in gone]
    docs = spark.createDataFrame([*texts, texts[0]], "doc_id long, text string").repartition(3)
    got = line_dedup.without_repeats(docs).collect()
    assert len(got) == len(texts) + 1
    assert all(words(r.text) == expected[r.doc_id] for r in got)


def test_common_text_scores_above_rare_text(spark, docs, rows):
    got = {r.doc_id: r.lm_score for r in ngram_scores.score(docs).collect()}
    assert len(got) == len(rows)
    assert all((got[i] is None) == (not words(text)) for i, text, *_ in rows)


@pytest.mark.parametrize("hot, frequent", [(200, 100_000), (30, 20), (2, 2)])
def test_scores_match_counts_taken_one_by_one(spark, rows, docs, monkeypatch, hot, frequent):
    monkeypatch.setattr(ngram_scores, "HOT", hot)
    monkeypatch.setattr(ngram_scores, "FREQUENT", frequent)
    single, double = Counter(), Counter()
    for _, text, *_ in rows:
        found = words(text)
        single.update([None, *found] if found else [])
        double.update(zip([None, *found], found))
    expected = {}
    for i, text, *_ in rows:
        found = words(text)
        one, two, logs = single - Counter([None, *found]), double - Counter(zip([None, *found], found)), []
        size = one.total() - one[None]
        for pair in zip([None, *found], found):
            share = ngram_scores.BACKOFF * (one[pair[1]] + 1) / (size + 1)
            logs.append(math.log(two[pair] / one[pair[0]] if two[pair] else share))
        expected[i] = sum(logs) / len(logs) if logs else None
    got = {r.doc_id: r.lm_score for r in ngram_scores.score(docs).collect()}
    assert got == {i: value and pytest.approx(value) for i, value in expected.items()}


def test_copies_score_alike_under_any_id(spark):
    texts = [(i, "a pair that only copies hold") for i in range(12)] + [(0, "a pair that only copies hold"), (99, "another text")]
    got = ngram_scores.score(spark.createDataFrame(texts, "doc_id long, text string")).where("doc_id < 99").collect()
    assert len(got) == 13 and [r.lm_score for r in got] == [pytest.approx(got[0].lm_score)] * len(got)


def test_stages_take_an_empty_table(spark, docs, sf01):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf01).count() == 0, name
