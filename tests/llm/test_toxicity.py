from __future__ import annotations

import itertools

import numpy as np

from shoplens.llm.toxicity import (
    CHAIN, SpanTagger, chains, fit_tagger, forward_backward, tag_toxicity, toxicity_scores, without_toxic,
)

# Harmless words stand for insults in the texts made up for these tests.
CLEAN = ["the garden has a gate", "rain fell on the hill", "a boat and the sea", "the road to town"]


def texts(n=60):
    for i in range(n):
        words = [f"w{i}x{j}" for j in range(30)] + CLEAN[i % 4].split()
        yield " ".join(words), 0
        words[i % 30 : i % 30] = ["blorp" if i % 2 else f"zzgrim{i}"]
        yield " ".join(words[::-1]), 1


def test_marginals_equal_those_over_all_taggings():
    rng = np.random.default_rng(0)
    evidence, links = rng.normal(size=(3, 5)), rng.normal(size=(2, 2))
    real = np.arange(5) < np.array([5, 3, 1])[:, None]
    forward, backward = forward_backward(evidence, real, links)
    odds = forward * backward
    for row, length in enumerate((5, 3, 1)):
        weight = np.zeros((length, 2))
        for tags in itertools.product((0, 1), repeat=length):
            w = np.exp(sum(evidence[row, i] for i in range(length) if tags[i]) + sum(links[a, b] for a, b in itertools.pairwise(tags)))
            weight[np.arange(length), tags] += w
        assert np.allclose(odds[row, :length], weight[:, 1] / weight[:, 0])


def test_chains_keep_documents_apart():
    laid, real = chains(np.arange(1, CHAIN + 4), np.array([CHAIN + 1, 0, 2]))
    assert real.sum(1).tolist() == [CHAIN, 1, 2] and laid[2, :2].tolist() == [CHAIN + 2, CHAIN + 3]


def test_learned_words_are_found_where_they_stand(spark):
    tagger = fit_tagger(list(texts()))
    text = "the É gate, Zzgrim99! and blorp blorp " + "far " * 500 + "blorp"
    rows = [(1, text, "x"), (2, CLEAN[0], "x"), (3, None, None), (4, "", "x"), (4, "", "x"), (None, "blorp", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = sorted(tag_toxicity(docs, tagger).collect(), key=lambda r: r["doc_id"] or 0)
    assert [r["score"] > 0.7 for r in got] == [True, True, False, False, False, False]
    assert [r["score"] for r in got[3:]] == [0, 0, 0]
    assert [text[s["start"] : s["end"]] for s in got[1]["spans"]] == ["Zzgrim99", "blorp blorp", "blorp"]
    assert tag_toxicity(docs.limit(0), tagger).count() == 0
    assert [r["doc_id"] for r in without_toxic(docs, tagger).collect()] == [2, 3, 4, 4]


def test_without_toxic_samples_nothing_is_toxic():
    tagger = fit_tagger([("a b", 0)])
    assert isinstance(tagger, SpanTagger) and max(tagger.marginals([["a", "q"]])[0]) < 0.1
    assert fit_tagger([]).marginals([[]])[0].tolist() == []


def test_held_out_documents(spark, medium_dir):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    got = [r for r in toxicity_scores(spark, medium_dir).collect() if r["held_out"] and r["doc_id"] in labels]
    assert np.mean([r["predicted"] == labels[r["doc_id"]] for r in got]) > 0.95
