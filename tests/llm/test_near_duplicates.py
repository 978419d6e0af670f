from __future__ import annotations

import re
from fractions import Fraction

import numpy as np
import pytest

from shoplens.llm import near_duplicates as n
from shoplens.llm.components import connected_components


def plain_sets(texts, words):
    out = {}
    for doc, text in texts.items():
        own = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        out[doc] = {tuple(own[i : i + words]) for i in range(max(1, len(own) - words + 1))} if own else set()
    return out


def expected(texts, words, percent):
    sets, root = plain_sets(texts, words), {d: d for d in texts}

    def top(d):
        while root[d] != d:
            d = root[d]
        return d

    docs = sorted(texts)
    for i, a in enumerate(docs):
        for b in docs[:i]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {d: (len(sets[d]), top(d)) for d in docs}


def made_up_texts():
    """Copies with a few words changed, of bases with 1 to 120 words."""
    rng = np.random.default_rng(3)
    texts = {-1: None, 0: "", 1: " \n", 2: "One", 3: "one", 4: "one two", 5: "One TWO"}
    for base in range(40):
        words = [f"b{base}w{i}" for i in rng.integers(0, 300, rng.integers(1, 120))]
        for _ in range(5):
            own = list(words)
            for at in rng.integers(0, len(own), rng.integers(0, 4)):
                own[at] = "changed"
            texts[int(rng.integers(10, 10**9))] = " ".join(own + ["end"] * int(rng.integers(0, 2)))
    return texts


@pytest.mark.parametrize(("words", "percent", "tile"), [(3, 90, 2000), (5, 80, 4), (1, 90, 2000)])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, words, percent, tile):
    monkeypatch.setattr(n, "TILE", tile)  # small tiles cut families apart
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, component_id int").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in n.near_duplicates(docs, words, percent).collect()}
    assert got == expected(texts, words, percent)


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(1)
    for percent in (80, 90):
        signatures = n.Signatures(Fraction(percent, 100))
        for size in [*range(1, 60), 200, 999]:
            items = rng.integers(0, 2**63, 2 * size).astype(np.uint64)
            for extra in range(size // 4 + 1):
                for lost in range(extra + 1):
                    other = np.concatenate([items[lost:size], items[size : size + extra - lost]])
                    if 100 * (size - lost) >= percent * (size + extra - lost):
                        assert set(signatures.of(items[:size]).tolist()) & set(signatures.of(other).tolist()), (percent, size, lost, extra)


def test_similar_sets_share_a_signature_without_their_common_items():
    rng = np.random.default_rng(4)
    for percent in (80, 90):
        signatures = n.Signatures(Fraction(percent, 100))
        for size in [*range(1, 60, 3), 100, 200, 999]:
            for share in (0.1, 0.5, 0.8, 0.9, 1):
                items = rng.integers(0, 2**63, 2 * size).astype(np.uint64)
                rare = rng.random(2 * size) > share
                lost = next(k for k in range(size, -1, -1) if 100 * (size - k) >= percent * (size + k))
                a, b = slice(0, size), slice(lost, size + lost)
                assert set(signatures.of(items[a], rare[a]).tolist()) & set(signatures.of(items[b], rare[b]).tolist()), (percent, size, share)


def test_common_lines_tie_no_documents_together(spark, monkeypatch):
    """Every text has the same long line; only the copies with one changed word belong together."""
    monkeypatch.setattr(n, "crowded", lambda counts: counts > 20)
    line = " ".join(f"licence{i}" for i in range(40))
    texts = {i: f"{line} " + " ".join(f"d{i // 2}w{j}" for j in range(60)) + f" end{i}" for i in range(60)} | {100: line, 101: line}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in n.near_duplicates(docs, 5, 80).collect()}
    assert got == expected(texts, 5, 80)


def test_near_copies_do_not_meet_again_at_each_signature(spark, monkeypatch):
    """Made-up texts that differ in their last word share some fifty signatures. They are too few for their words to count as common."""
    met = []
    monkeypatch.setattr(n, "connected_components", lambda edges: met.append(edges.select("a").distinct().count()) or connected_components(edges))
    texts = {i: " ".join(f"w{j}" for j in range(200)) + f" end{i}" for i in range(25)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in n.near_duplicates(docs, 5, 80).collect()}
    assert got == dict.fromkeys(texts, 0)
    assert met[0] < len(texts) / 2  # most of them count as one where signatures meet


def test_sets_without_common_items_share_no_signature():
    rng = np.random.default_rng(2)
    signatures = n.Signatures(Fraction(80, 100))
    found = [np.unique(signatures.of(rng.integers(0, 2**63, size).astype(np.uint64))) for size in rng.integers(5, 300, 500)]
    every = np.concatenate(found)
    assert len(np.unique(every)) == len(every)


def test_components_of_paths(spark):
    path = [(i, i + 1) for i in range(30)] + [(100, 99), (99, 98), (5, 5)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(path, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {98: 98, 99: 98, 100: 98}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_table(spark):
    assert n.near_duplicates(spark.createDataFrame([], "doc_id long, text string"), 3, 90).count() == 0
