"""Removal of word passages that earlier documents have, by relative Lempel-Ziv parsing.

Each block of passages is indexed by a suffix array and serves as reference for
itself. A passage is read greedily as factors: the longest runs of words from
its place on that an earlier document in the block has. A factor of at least a
window is a repeat. The next factor is sought from the first window that
crosses the factor's end, since that window may occur elsewhere.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.passages import Windows, apply_to_repeats
from shoplens.llm.suffixes import suffix_array

WORD = re.compile("[^\x20\x09-\x0d]+")


def word_codes(text: str) -> np.ndarray:
    """A 32-bit hash for each word. Thirteen of them in a row tell passages apart."""
    return np.fromiter(map(xxhash.xxh32_intdigest, text.encode("utf-8", "surrogatepass").split()), "<u4")


def factored_windows(doc: np.ndarray, codes: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows inside factors of at least a window: row of ``codes`` and place in it, in order.

    Rows hold passages, filled up behind their sizes. All of them are read at
    once, a factor or a word at a time.
    """
    rows, stride = len(sizes), codes.shape[1] + 1
    laid = np.zeros((rows + 1, stride), np.int64)  # a 0 ends each passage
    laid[:-1, :-1] = codes.astype(np.int64) + 1
    laid[:-1][np.arange(stride) >= sizes[:, None]] = 0
    text = laid.ravel()
    which, place = np.nonzero(np.arange(stride) <= sizes[:, None] - window)
    starts = which * stride + place
    # The earliest document with each window, and where it stands.
    ranks = suffix_array(text, window)[1][starts]
    order = np.lexsort((doc[which], ranks))
    new = np.concatenate([[True], ranks[order][1:] != ranks[order][:-1]])[: len(order)]
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    source = np.full(len(text), -1)
    source[starts[order]] = np.where(doc[which[leader]] < doc[which[order]], starts[leader], -1)

    found, row, at = [], np.arange(rows), np.zeros(rows, np.int64)
    while len(row):
        here = row * stride + at
        there = source[here]
        length = np.where(there >= 0, window, 0)
        growing = np.flatnonzero(there >= 0)
        while len(growing):
            a, b = text[here[growing] + length[growing]], text[there[growing] + length[growing]]
            growing = growing[(a == b) & (a > 0)]
            length[growing] += 1
        inside = np.maximum(0, length - window + 1)
        found.append(np.repeat(here, inside) + np.arange(inside.sum()) - np.repeat(np.cumsum(inside) - inside, inside))
        at = at + np.maximum(1, inside)
        left = at <= sizes[row] - window
        row, at = row[left], at[left]
    every = np.sort(np.concatenate(found)) if found else starts[:0]
    return every // stride, every % stride


def without_spans(items: list, spans: list[tuple[int, int]]) -> list:
    """What lies outside the spans."""
    kept, at = [], 0
    for start, end in spans:
        kept += items[at:start]
        at = end
    return kept + items[at:]


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Texts without the words in windows that start in a document with a smaller doc_id.

    ``docs`` has doc_id, a unique integer, and text. Words are runs without
    blanks and ASCII control white space. Windows are judged on the input.
    Returns per row doc_id, n_words, n_removed and kept: the other words, a
    blank between them. Null and empty texts have no words.
    """

    def finish(texts: list[str], spans: list[list[tuple[int, int]]]) -> dict[str, pa.Array]:
        words = [WORD.findall(t) for t in texts]
        kept = [without_spans(w, s) for w, s in zip(words, spans, strict=True)]
        return {
            "n_words": pa.array([len(w) for w in words], pa.int64()),
            "n_removed": pa.array([len(w) - len(k) for w, k in zip(words, kept, strict=True)], pa.int64()),
            "kept": pa.array([" ".join(k) for k in kept], pa.string()),
        }

    return apply_to_repeats(
        docs, Windows(word_codes, "<u4", window, min(5, window)), finish, "n_words long, n_removed long, kept string", factored_windows)


def repeated_word_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 13 words that an earlier one has."""
    found = remove_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.selectExpr("doc_id", "n_words", "n_removed", "sha2(kept, 256) as kept_sha256")
