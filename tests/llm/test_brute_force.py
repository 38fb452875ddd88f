"""Corpus operators against plain Python versions.  All texts, secrets and URLs here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import os
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from idsift.llm import decontamination, line_dedup, line_quality, line_runs, secret_scan, simhash_dedup, source_mixing, token_files, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    parts = ["password", "Token", "API_KEY", "apikey", '"', "'", " ", " ", ":", "=", "hunter22", "abc", "AKIA" + "B7" * 9, "AKIA7",
             "0123456789abcdef" * 2, "deadbeef", "é", "😀", "\n", "secret", "=/+.", "passwd=", "Zz9" * 12, "river", "stone", "#", "\x00", "\u00a0"]
    found = ["".join(rng.choices(parts, k=rng.randrange(1, 60))) for _ in range(250)]
    found += [" ".join(rng.choices(["a", "b", "river", "Stone!", "É"], k=rng.randrange(1, 200))) for _ in range(60)]
    return [None, "", " \n\n ", "x " * 4000, found[0], found[-1], *found]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    """A table of the texts, with sources of very different sizes."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    return path


def base_secrets(text: str) -> list[tuple[int, int, int]]:
    kinds = [(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, group, least) in enumerate(kinds)
                  for m in re.finditer(pattern, text) if len(m[group]) >= least)


def test_secrets_match_a_plain_search(spark, folder, texts):
    names = ["assign", "access", "hex"]
    for row in secret_scan.secrets_from_tables(spark, folder).collect():
        spans = base_secrets(texts[row.doc_id] or "")
        listed = [f"{names[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)]
        assert set(listed) <= set(row.spans.split(","))


def test_quality_measures_match_plain_counts(spark, folder, texts):
    for row in line_quality.line_quality_from_tables(spark, folder).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        places = defaultdict(list)
        for at in range(len(words) - 2):
            places[tuple(words[at : at + 3])].append(at)
        again = {at + k for starts in places.values() if len(starts) > 1 for at in starts for k in range(3)}
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), failed)
        assert not (failed and row.kept)


def test_fingerprints_match_a_plain_count_of_bits(spark, folder, texts):
    for row in simhash_dedup.near_duplicates_from_tables(spark, folder).collect():
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert row.fingerprint == f"{bits:016x}"


def test_contamination_matches_a_search_for_every_window(spark):
    rng = random.Random(3)
    some = lambda n: [rng.choice("abc") for _ in range(n)]
    items = {i: some(n) for i, n in enumerate([0, 1, 3, 9, 10, 11, 14, 30])} | {8: ["x", "x"], 9: ["x", "x"]}
    del items[1], items[2]  # so short that every text would hold them
    texts = [some(rng.randrange(150)) + ["x"] * rng.randrange(4) + items[rng.choice([3, 5, 6])][:rng.randrange(5, 15)] for _ in range(80)]
    docs = spark.createDataFrame([(i, " ,".join(t).upper()) for i, t in enumerate(texts)] + [(99, None)], "doc_id long, text string")
    table = spark.createDataFrame([(i, "-".join(w)) for i, w in items.items()], "item_id long, text string")
    for row in decontamination.find_contamination(docs, table).select("doc.doc_id", "n_words", "spans", "items").collect():
        words, hit, names = texts[row.doc_id] if row.doc_id < 99 else [], set(), set()
        for name, item in items.items():
            size = min(10, len(item))
            windows = {tuple(item[at : at + size]) for at in range(len(item) - size + 1)} if item else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    names.add(str(name))
        assert row.n_words == len(words) and list(row["items"]) == sorted(names)
        assert {at for span in row.spans for at in range(span.start, span.end)} == hit


def test_mixture_comes_near_its_targets(spark, folder, texts):
    rows = source_mixing.mixture_from_tables(spark, folder).collect()
    source = {r.doc_id: r.source for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in rows:
        name = source[r.doc_id]
        assert r["size"] == len(WORD.findall(texts[r.doc_id] or "")) and r.taken % max(r["size"], 1) == 0 and r.taken <= 3 * r["size"]
        sizes[name], taken[name] = sizes[name] + r["size"], taken[name] + r.taken
        largest[name] = max(largest[name], r["size"])
    weights = {name: (1, 2, 3)[i % 3] for i, name in enumerate(sorted(sizes, key=lambda n: (n is None, n or "")))}
    open_, targets = set(sizes), {}
    while True:
        left, shares = sum(sizes.values()) - sum(targets.values()), sum(weights[n] for n in open_)
        full = {n for n in open_ if left * weights[n] / shares > 3 * sizes[n]}
        if not full:
            break
        targets |= {n: 3 * sizes[n] for n in full}
        open_ -= full
    targets |= {n: left * weights[n] / shares for n in open_}
    for r in rows:
        name = source[r.doc_id]
        assert r.source_size == sizes[name] and r.target == pytest.approx(targets[name])
        assert abs(taken[name] - targets[name]) <= largest[name]
    assert sorted(rows) == sorted(source_mixing.mixture_from_tables(spark, folder).collect())


def test_token_file_checksums_match_the_library(spark, folder, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for row in token_files.token_files_from_tables(spark, folder).collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_url_rules_match_a_plain_search(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]
    hosts = ["example.org", "WWW.Example.ORG", "a.com", "com", "notexample.org", "example.organic", "net"]
    urls = [f"{scheme}{host}{path}" for scheme in ("http://", "x://", "") for host in hosts
            for path in ("", "/", "/es/a", "/es", "/en/12?q", "/en/2", "/fr/#x", "/de/://", "?/de/", "#/fr/")] + [None, ""]
    for row in url_filter.judge(spark.createDataFrame([(u,) for u in urls], "url string")).select("row.url", "host", "path", "rule", "verdict").collect():
        rest = (row.url or "").split("://", 1)[1] if "://" in (row.url or "") else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        assert (row.host, row.path) == (host.lower(), path)
        fits = [(h + p, v) for h, p, v in rules if (row.host == h or row.host.endswith("." + h)) and path.startswith(p)]
        longest = max(fits, key=lambda rule: len(rule[0]), default=None)
        assert (row.rule.site if row.rule else None) == (longest and longest[0])
        assert row.verdict == longest[1] if longest else row.verdict in ("allow", "block")


def test_repeated_lines_match_a_plain_search(spark):
    """Later copies of runs of lines with 20 words or more go; shorter ones stay."""
    rng = random.Random(5)
    lines = [" ".join(f"{name}{i}" for i in range(n)) for name, n in zip("abcdefgh", (1, 2, 3, 5, 8, 13, 19, 25))] + ["", " \t"]
    texts = {i: [rng.choice(lines) if rng.random() < 0.85 else f"only {i} {rng.random()}" for _ in range(rng.randrange(25))] for i in range(60)}
    texts |= {60: texts[7], 61: ["a0"] * 45, 62: []}
    seen, expected = set(), {}
    for i, text in sorted(texts.items()):
        full, gone = [line.split() for line in text if line.strip()], set()
        starts = np.cumsum([0] + [len(line) for line in full])
        for a in range(len(full)):
            for b in range(a + 1, len(full) + 1):
                if starts[b] - starts[a] >= line_runs.MIN_RUN_WORDS:
                    run = tuple(map(tuple, full[a:b]))
                    if run in seen:
                        gone |= set(range(starts[a], starts[b]))
                    seen.add(run)
        expected[i] = gone
    hashed = F.transform(F.split("text", "\n"), lambda line: F.transform(F.array_remove(F.split(line, r"[ \t]+"), ""), lambda w: F.xxhash64(w)))
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in texts.items()], "id long, text string")
    got = {i: set() for i in texts}
    for r in line_runs.later_runs(docs.select("id", F.col("id").alias("row"), hashed.alias("lines"))).collect():
        got[r.row] |= set(range(r.first, r.end))
    assert got == expected and any(expected.values())


def test_a_short_footer_stays_once(spark):
    footer = "\n".join(" ".join(f"notice{k}x{i}" for i in range(15)) for k in range(3))
    docs = spark.createDataFrame([(i, f"text {i}\n\n{footer}") for i in range(50)], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()}
    assert kept.pop(0) == f"text 0\n\n{footer}"
    assert {i: t.strip() for i, t in kept.items()} == {i: f"text {i}" for i in range(1, 50)}
