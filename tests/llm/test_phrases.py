from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoplens.llm import phrases as p

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plainly(docs, least=100, percent=100, top=2000):
    """Rows by counting every phrase of 1 to 5 words in a dictionary."""
    counts = defaultdict(Counter)
    for text, lang in docs:
        found = counts[lang or "und"]
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i : i + size]) for size in range(1, 6) for i in range(len(words) - size + 1))
    rows = set()
    for lang, f in counts.items():
        n = sum(c for w, c in f.items() if len(w) == 1)
        candidates = {w: c for w, c in f.items() if len(w) > 1 and c >= least}
        within = Counter()
        for w, c in candidates.items():
            for size in range(2, len(w)):
                for i in range(len(w) - size + 1):
                    within[w[i : i + size]] = max(within[w[i : i + size]], c)
        scored = []
        for w, a in candidates.items():
            if not within[w] or 100 * within[w] < percent * a:
                score, _, l, r = min((1000 * a * n // (f[w[:k]] * f[w[k:]]), k, f[w[:k]], f[w[k:]]) for k in range(1, len(w)))
                scored.append((-score, -a, " ".join(w).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            rows.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return rows


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs = [(r["text"], r["lang"]) for r in spark.read.parquet(f"{path}/documents.parquet").collect()]
    rows = [tuple(r) for r in p.corpus_collocations(spark, path).collect()]
    want = plainly(docs)
    assert len(rows) == len(want) > 0 and set(rows) == want


# Texts made up for the test.
TEXTS = [
    ("New York City is big. New York is NEW york, city\tis\x0bbig", "en"), ("new york city is big", "en"), (None, "en"), ("", None),
    ("a a a a a a a", None), ("a a a, b \x00 b \x00 b \x00", "und"), ("Ä Ö ä ö Ä Ö x\xa0y z x\xa0y z", "x"), ("new york city is big " * 3, "fr"),
]


@pytest.mark.parametrize(("least", "percent", "top"), [(2, 100, 2000), (1, 100, 2000), (2, 50, 3), (3, 101, 5)])
def test_odd_rows(spark, least, percent, top):
    docs = spark.createDataFrame([(t, g, 1, "x") for t, g in TEXTS * 2], "text string, lang string, n int, phrase string")
    rows = [tuple(r) for r in p.collocations(docs, least, percent, top).collect()]
    want = plainly(TEXTS * 2, least, percent, top)
    assert len(rows) == len(want) and set(rows) == want
    assert p.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [1, 1000])  # no word is that common, or every one
def test_stripes_add_up_across_batches(spark, monkeypatch, common):
    rng = np.random.default_rng(3)
    words = [f"w{n}" for n in range(12)]
    texts = [(" ".join(rng.choice([*words, "e.", "\n"], 200)), "en") for _ in range(60)]
    monkeypatch.setattr(p, "COMMON", common)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        docs = spark.createDataFrame(texts, "text string, lang string").repartition(7)
        assert {tuple(r) for r in p.collocations(docs, 5).collect()} == plainly(texts, 5)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_stripes_gather_what_follows_a_prefix():
    found = np.array([[5, 7, 1], [3, 3, 9], [3, 3, 9], [3, 3, 2]])
    assert p.stripes(found, None, np.array([5])).to_pylist() == [
        {"prefix": [3, 3], "part": 0, "next": [2, 9], "counts": [1, 2]}, {"prefix": [5, 7], "part": 32, "next": [1], "counts": [1]}]
    assert p.stripes(found, np.array([4, 1, 2, 3]), np.array([5])).to_pylist()[0]["counts"] == [3, 3]


@pytest.mark.parametrize(("held", "most"), [(0, 3), (3, 2), (4, 1), (100, 1)])
def test_phrases_of_a_task_are_added_up_before_they_leave_it(monkeypatch, held, most):
    monkeypatch.setattr(p, "HELD", held)
    groups = [np.array([[5, 7], [3, 9], [5, 7]]), np.array([[5, 7], [3, 2]]), np.array([[3, 9]])]
    handed_on, total = list(p.combined(iter(groups))), Counter()
    for found, counts in handed_on:
        assert found.tolist() == sorted(map(list, set(map(tuple, found.tolist()))))
        total.update(dict(zip(map(tuple, found.tolist()), counts.tolist())))
    assert total == {(5, 7): 3, (3, 9): 2, (3, 2): 1} and len(handed_on) == most


def test_runs_are_counted_in_few_tasks(spark, monkeypatch):
    real, tasks = p.count_phrases, []
    monkeypatch.setattr(p, "count_phrases", lambda source, *rest: tasks.append(source.rdd.getNumPartitions()) or real(source, *rest))
    texts = [("a b c a b", "en")] * 40
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        docs = spark.createDataFrame(texts, "text string, lang string").repartition(20)
        assert {tuple(r) for r in p.collocations(docs, 2).collect()} == plainly(texts, 2)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert tasks == [20, 8, 8, 8]


def test_a_shared_code_of_frequent_words_changes_all_codes(spark, monkeypatch):
    real = p.word_codes
    monkeypatch.setattr(p, "word_codes", lambda words, lang, seed: np.where(real(words, lang, seed) == 0, 0, 1) if seed == 0 else real(words, lang, seed))
    texts = [("a b c a b", "en")] * 3
    assert {tuple(r) for r in p.collocations(spark.createDataFrame(texts, "text string, lang string"), 2).collect()} == plainly(texts, 2)
