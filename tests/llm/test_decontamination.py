from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import decontamination as d
from shoplens.llm.suffixes import suffix_array


def words(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def expected(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(1, len(w) - window + 1)) if w else ():
            part = w[i : i + window]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(x for x in found if x is not None)


TEXTS = st.lists(st.sampled_from(["A", "b", "c,", "É", "9"]), max_size=14).map(" ".join)


@settings(max_examples=150, deadline=None)
@given(TEXTS, st.lists(TEXTS, max_size=4), st.integers(1, 4))
def test_occurrences_match_a_plain_search(text, passages, window):
    items = [(str(i), p) for i, p in enumerate(passages)]
    windows = d.benchmark_windows([(i, d.benchmark_words(p)) for i, p in items if words(p)], window)
    n_words, n_hit, found = expected(text, items, window)
    if not len(windows.lengths):
        assert n_hit == 0
        return
    codes = np.array([windows.vocabulary.get(w, 0) for w in d.benchmark_words(text)], np.int64)
    which, at = d.occurrences(codes, windows)
    hit = {p for w, a in zip(which, at, strict=True) for p in range(a, a + windows.lengths[w])}
    assert (len(codes), len(hit)) == (n_words, n_hit)
    assert sorted({i for w in which for i in windows.items[w]}) == found


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 9))
def test_suffix_array_sorts_to_its_depth(codes, depth):
    order, ranks = suffix_array(np.array(codes, np.int64), depth)
    prefixes = [codes[i : i + depth] for i in range(len(codes))]
    assert [prefixes[i] for i in order] == sorted(prefixes)
    assert all((ranks[i] == ranks[j]) == (prefixes[i] == prefixes[j]) for i in range(len(codes)) for j in range(i))


def test_report_over_tables_and_blocks(spark, small_dir, monkeypatch):
    # Small blocks make the benchmark go round several times.
    whole = {r["doc_id"]: r for r in d.contamination_report(spark, small_dir).collect()}
    monkeypatch.setattr(d, "BLOCK_WORDS", 300)
    blocks = {r["doc_id"]: r for r in d.contamination_report(spark, small_dir).collect()}
    assert whole == blocks
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    items = [(str(r["item_id"]), r["text"]) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    assert any(r["contaminated"] for r in whole.values())
    for doc in docs[:40] + [x for x in docs if whole[x["doc_id"]]["contaminated"]]:
        n, hit, found = expected(doc["text"], items, 10)
        row = whole[doc["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (n, hit, len(found))
        assert row["items_sha256"] == hashlib.sha256(",".join(found).encode()).hexdigest()


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, "One two", None), (4, "zero one, TWO three", "c")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(
        [(1, "one two", "x"), (1, "one two", "x"), (None, "two three", "x"), (3, None, "x"), (4, "...", "x")], "item_id long, text string, doc_id string")
    got = {r[0]: tuple(r)[1:] for r in d.benchmark_matches(docs, benchmark).collect()}
    assert got == {1: (0, [], []), 2: (0, [], []), 3: (2, [(0, 2)], ["1"]), 4: (4, [(1, 4)], ["1"])}
    assert [r["doc_id"] for r in d.without_benchmark_text(docs, benchmark).collect()] == [1, 2]
    assert d.without_benchmark_text(docs, benchmark.limit(0)).count() == 4
    assert d.benchmark_matches(docs.limit(0), benchmark).count() == 0
