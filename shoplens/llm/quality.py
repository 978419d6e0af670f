"""Text quality by a small convolutional network over bytes.

A text is read as overlapping chunks of bytes, from its first to its last.
Learned filters respond to each chunk; the strongest response of each filter
anywhere in the text goes into one probability. Training runs on the driver
over a bounded sample, scoring inside the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import text_slices
from shoplens.llm.labelled import fold, sample_texts

#: A chunk's bytes, and how many bytes further the next one starts.
WIDTH, STEP = 16, 4
SHIFTS = WIDTH // STEP
#: Numbers that stand for a byte, and filters.
DEPTH, FILTERS = 6, 16
#: Labelled documents of either kind that the network is fitted on.
SAMPLE = 2500
#: Bytes that are put through the filters at a time.
BLOCK = 1 << 18


def blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts in blocks of about ``BLOCK`` bytes: padded bytes, each part's text, and its range of chunks.

    Long texts are cut into parts that overlap as chunks do. Zeros fill the
    last chunks of a part and keep its range apart from the next one.
    """
    parts, owners, size = [], [], 0

    def laid() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.cumsum([0] + [len(p) // STEP for p in parts[:-1]])
        counts = [min(BLOCK, len(p) - WIDTH) // STEP for p in parts]
        return np.frombuffer(b"".join(parts), np.uint8), np.array(owners), np.stack([starts, starts + np.maximum(1, counts)], 1)

    for owner, text in enumerate(texts):
        for at in range(0, max(1, len(text)), BLOCK):
            part = text[at : at + BLOCK + WIDTH - STEP]
            parts.append(part + bytes(-len(part) % STEP + WIDTH))
            owners.append(owner)
            size += len(part)
            if size >= BLOCK:
                yield laid()
                parts, owners, size = [], [], 0
    if parts:
        yield laid()


@dataclass
class ByteNetwork:
    """Weights: a vector per byte value, filters over a chunk's vectors, and the output."""

    table: np.ndarray  # 256 x DEPTH
    filters: np.ndarray  # WIDTH * DEPTH x FILTERS
    output: np.ndarray  # FILTERS
    bias: float

    def responses(self, data: np.ndarray) -> np.ndarray:
        """A row per chunk of ``data``."""
        steps = self.table[data].reshape(-1, STEP * DEPTH)
        # A chunk is SHIFTS steps; each part of the filters meets all steps once.
        split = self.filters.reshape(SHIFTS, STEP * DEPTH, FILTERS)
        out = steps @ split[0]
        for shift in range(1, SHIFTS):
            out[:-shift] += steps[shift:] @ split[shift]
        return out

    def pooled(self, texts: list[bytes]) -> np.ndarray:
        """The strongest response of every filter in every text."""
        best = np.full((len(texts), FILTERS), -np.inf, np.float32)
        for data, owners, ranges in blocks(texts):
            np.maximum.at(best, owners, np.maximum.reduceat(self.responses(data), ranges.ravel())[::2])
        return best

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        strength = np.tanh(self.pooled(texts)) @ self.output + self.bias
        return 1 / (1 + np.exp(-strength.astype(np.float64)))


def fit_network(samples: list[tuple[str, int]], steps: int = 1500, seed: int = 7) -> ByteNetwork:
    """Fit by Adam on the log loss. Only each filter's strongest chunk passes a gradient on.

    ``steps`` batches of 32 texts are read, if need be the same texts again. Both labels weigh the same. Without samples of both, every text gets 0.5.
    """
    random = np.random.default_rng(seed)
    shapes = [(256, DEPTH), (WIDTH * DEPTH, FILTERS), (FILTERS,), (1,)]
    values = [random.normal(0, s, shape).astype(np.float32) for s, shape in zip((0.5, 0.1, 0.3, 0.0), shapes, strict=True)]
    texts, labels = [t.encode() for t, _ in samples], np.array([y for _, y in samples], np.float32)
    if len(set(labels.tolist())) < 2:
        return ByteNetwork(values[0], values[1], values[2] * 0, 0.0)
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    count, epochs = 0, -(-steps * 32 // len(texts))
    for epoch in range(epochs):
        order = random.permutation(len(texts))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            network = ByteNetwork(*values[:3], float(values[3][0]))
            best = np.full((len(batch), FILTERS), -np.inf, np.float32)
            chunks = np.zeros((len(batch), FILTERS, WIDTH), np.uint8)
            for data, owners, ranges in blocks([texts[i] for i in batch]):
                out = network.responses(data)
                for owner, (start, end) in zip(owners, ranges, strict=True):
                    at = out[start:end].argmax(0)
                    top = out[start + at, np.arange(FILTERS)]
                    better = top > best[owner]
                    best[owner][better] = top[better]
                    where = (start + at[better])[:, None] * STEP + np.arange(WIDTH)
                    chunks[owner, better] = np.append(data, np.zeros(WIDTH, np.uint8))[where]
            hidden = np.tanh(best)
            chance = 1 / (1 + np.exp(-(hidden @ values[2] + values[3])))
            error = ((chance - labels[batch]) * weight[batch] / len(batch)).astype(np.float32)
            inner = error[:, None] * values[2] * (1 - hidden**2)  # texts x filters
            vectors = values[0][chunks]  # texts x filters x WIDTH x DEPTH
            back = (inner[:, :, None] * values[1].T).reshape(*chunks.shape, DEPTH)
            table = np.zeros_like(values[0])
            np.add.at(table, chunks.ravel(), back.reshape(-1, DEPTH))
            slopes = [table, np.einsum("tf,tfx->xf", inner, vectors.reshape(*inner.shape, -1)), error @ hidden, error.sum(keepdims=True)]
            count += 1
            rate = 0.01 * (1 - epoch / epochs) + 0.001
            for value, slope, (mean, spread) in zip(values, slopes, moments, strict=True):
                mean += 0.1 * (slope - mean)
                spread += 0.01 * (slope**2 - spread)
                value -= rate * (mean / (1 - 0.9**count)) / (np.sqrt(spread / (1 - 0.99**count)) + 1e-7)
    return ByteNetwork(*values[:3], float(values[3][0]))


def score_quality(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The probability of each whole text to be of good quality.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id and
    score per row. Null and empty texts get the score of a chunk of zeros.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [(t or "").encode() for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(shared.value.probabilities(texts))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labelled ones is held out of the fit."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    network = fit_network(sample_texts(docs, labels.filter(fold("doc_id", 5) != 0), "quality", SAMPLE))
    return score_quality(docs, network).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
