"""Toxic spans by a linear-chain conditional random field over words.

Every word gets a tag, toxic or not. The evidence for a tag is the word and its
beginnings, and neighbouring tags depend on each other. The forward-backward
algorithm gives each word's probability of being toxic; the largest one is the
document's score, and runs of likely words are the offending spans.

Labels exist for documents, so words are labelled from them first: a few words
and beginnings of words are chosen that hardly occur in other documents and
together explain the toxic ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import text_slices
from shoplens.llm.labelled import fold, sample_texts

WORD = re.compile(r"\w+")
#: Words of a document that form one chain.
CHAIN = 64
#: Labelled documents of either kind that a model is fitted on.
SAMPLE = 1500
#: Words whose evidence a worker keeps before it starts anew.
CACHE_SIZE = 400_000


def features(word: str) -> list[str]:
    """The word itself, and its first three to five characters."""
    return [word + "$", *(word[:n] for n in (3, 4, 5) if len(word) >= n)]


def chains(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay documents' words out in rows of at most ``CHAIN``; the second result marks real words."""
    rows = -(-lengths // CHAIN)
    first = (np.cumsum(rows) - rows) * CHAIN
    place = np.arange(len(values)) + np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
    out, real = np.zeros(int(rows.sum()) * CHAIN, values.dtype), np.zeros(int(rows.sum()) * CHAIN, bool)
    out[place], real[place] = values, True
    return out.reshape(-1, CHAIN), real.reshape(-1, CHAIN)


def forward_backward(evidence: np.ndarray, real: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds that each word is toxic given what stands before it and itself, and given what follows.

    ``evidence`` holds log odds, a row per chain; ``links`` the log weights of
    neighbouring tags. With two tags, both messages are single numbers.
    """
    own, m = np.exp(np.clip(evidence, -30, 30)), np.exp(links)
    forward, backward = np.empty_like(own), np.ones_like(own)
    odds = own[:, 0]
    forward[:, 0] = odds
    for t in range(1, own.shape[1]):
        odds = own[:, t] * (m[0, 1] + odds * m[1, 1]) / (m[0, 0] + odds * m[1, 0])
        forward[:, t] = odds
    for t in range(own.shape[1] - 2, -1, -1):
        after = own[:, t + 1] * backward[:, t + 1]
        backward[:, t] = np.where(real[:, t + 1], (m[1, 0] + after * m[1, 1]) / (m[0, 0] + after * m[0, 1]), 1)
    return forward, backward


@dataclass
class SpanTagger:
    """Fitted weights. An unknown feature is no evidence."""

    weights: dict[str, float]
    bias: float
    links: np.ndarray
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def evidence(self, words: list[str]) -> list[float]:
        known = self._known
        try:
            return [known[w] for w in words]
        except KeyError:
            pass
        if len(known) > CACHE_SIZE:
            known.clear()
        for word in words:
            if word not in known:
                known[word] = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
        return [known[w] for w in words]

    def marginals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The probability of each word of each text to be toxic."""
        lengths = np.array([len(t) for t in texts])
        if not lengths.sum():
            return [np.zeros(0) for _ in texts]
        laid, real = chains(np.concatenate([np.array(self.evidence(t), np.float64) for t in texts]), lengths)
        forward, backward = forward_backward(laid, real, self.links)
        odds = (forward * backward)[real]
        return np.split(odds / (1 + odds), np.cumsum(lengths)[:-1])


def toxic_features(samples: list[tuple[set[str], int]]) -> set[str]:
    """Features that explain the toxic samples (greedy set cover).

    A feature is worth the samples that it explains, less ten for each other
    sample that has it. Taking the best one for the samples left, and the most
    frequent of equals, passes over words that merely repeat in near copies of
    a toxic text.
    """
    counts = {0: Counter(), 1: Counter()}
    for found, label in samples:
        counts[label].update(found)
    holders: dict[str, set[int]] = {
        f: set() for f, n in counts[1].items() if n >= 2 and n > 10 * counts[0][f]
    }
    for i, (found, label) in enumerate(samples):
        for f in found if label else ():
            if f in holders:
                holders[f].add(i)
    # Frequent and never elsewhere: telling even if other words explain the same samples.
    support = max(3, 0.03 * sum(y for _, y in samples))
    chosen = {f for f, n in counts[1].items() if n >= support and n > 100 * counts[0][f]}
    least = max(2, sum(y for _, y in samples) // 500)
    while holders:
        best = max(holders, key=lambda f: (len(holders[f]) - 10 * counts[0][f], counts[1][f], -len(f), f))
        explained = holders.pop(best)
        if len(explained) - 10 * counts[0][best] < least:
            break
        chosen.add(best)
        holders = {f: left for f, own in holders.items() if len(left := own - explained) >= least}
    return chosen


def fit_tagger(samples: list[tuple[str, int]], steps: int = 40) -> SpanTagger:
    """Fit the field to texts and their labels by gradient ascent on its likelihood.

    Without toxic samples every word gets a small probability.
    """
    numbers: dict[str, int] = {}
    texts = [np.array([numbers.setdefault(w, len(numbers)) for w in WORD.findall(t.lower())], np.int64) for t, _ in samples]
    words = list(numbers)
    found = [({f for i in np.unique(t) for f in features(words[i])}, y) for t, (_, y) in zip(texts, samples, strict=True)]
    telling = toxic_features(found)
    if not telling:
        return SpanTagger({}, -6.0, np.zeros((2, 2)))
    del found
    names = {f: i for i, f in enumerate(sorted(telling))}
    pairs = np.array([(i, names[f]) for i, w in enumerate(words) for f in features(w) if f in names])
    toxic = np.zeros(len(words) + 1, bool)
    toxic[pairs[:, 0]] = True
    lengths = np.array([len(t) for t in texts])
    laid, real = chains(np.concatenate(texts), lengths)
    labels = np.concatenate([np.full(-(-len(t) // CHAIN), y) for t, (_, y) in zip(texts, samples, strict=True)])
    tags = toxic[laid] & real & (labels[:, None] == 1)
    # Chains without any telling word are alike; as many of them as of the others will do.
    telling_chain = (toxic[laid] & real).any(1)
    plain = np.flatnonzero(~telling_chain)
    kept = np.concatenate([np.flatnonzero(telling_chain), plain[:: max(1, len(plain) // max(1, telling_chain.sum()))]])
    laid, real, tags = laid[kept], real[kept], tags[kept]
    linked = real[:, 1:]
    seen = np.array([[(linked & (tags[:, :-1] == a) & (tags[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])

    theta = np.concatenate([np.zeros(len(names)), [-4.0], np.zeros(4)])  # weights, bias, links
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, bias, links = theta[: len(names)], theta[-5], theta[-4:].reshape(2, 2)
        scores = np.full(len(words), bias)
        np.add.at(scores, pairs[:, 0], weights[pairs[:, 1]])
        evidence = scores[laid]
        forward, backward = forward_backward(evidence, real, links)
        odds = forward * backward
        missing = np.where(real, tags - odds / (1 + odds), 0)
        by_word = np.bincount(laid.ravel(), missing.ravel(), len(words))
        after = np.exp(np.clip(evidence[:, 1:], -30, 30)) * backward[:, 1:]
        joint = np.exp(links)[:, :, None, None] * np.stack([np.ones_like(after), forward[:, :-1]])[:, None] * np.stack([np.ones_like(after), after])
        expected = (joint / joint.sum((0, 1)) * linked).sum((2, 3))
        slope = np.concatenate([np.bincount(pairs[:, 1], by_word[pairs[:, 0]], len(names)), [missing.sum()], (seen - expected).ravel()])
        slope -= 0.1 * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return SpanTagger(dict(zip(names, theta[: len(names)].tolist(), strict=True)), float(theta[-5]), theta[-4:].reshape(2, 2))


def tag_toxicity(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Scores and toxic spans of whole texts.

    ``docs`` has doc_id and text; other columns are ignored. Returns per row
    doc_id, score (the largest probability of a word to be toxic; 0 without
    words) and spans: character offsets of runs of words that are more likely
    toxic than not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            chances = shared.value.marginals([WORD.findall(t.lower()) for t in texts])
            spans = []
            for text, chance in zip(texts, chances, strict=True):
                own = []
                if (likely := chance > 0.5).any():
                    # Lower-casing may change a text's length but not its words.
                    at = [m.span() for m in WORD.finditer(text)]
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], likely, [0]]))) if len(at) == len(chance) else []
                    own = [{"start": at[a][0], "end": at[b - 1][1]} for a, b in zip(edges[::2], edges[1::2], strict=True)]
                spans.append(own)
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array([float(c.max(initial=0)) for c in chances]),
                 pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})))],
                ["doc_id", "score", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(tag, f"doc_id {kind}, score double, spans array<struct<start:long,end:long>>")


def without_toxic(docs: DataFrame, tagger: SpanTagger, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            chances = shared.value.marginals([WORD.findall((t or "").lower()) for t in batch.column("text").to_pylist()])
            yield batch.filter(pa.array([bool(c.max(initial=0) < threshold) for c in chances]))

    return docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labelled ones is held out of the fit."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    tagger = fit_tagger(sample_texts(docs, labels.filter(fold("doc_id", 3) != 1), "toxic", SAMPLE))
    return tag_toxicity(docs, tagger).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans"
    )
