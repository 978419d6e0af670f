"""Benchmark decontamination with suffix arrays over the training text.

Each slice of the training documents gets a suffix array of its words. Every
suffix of every benchmark item is looked up in it by binary search, which gives
the places where at least a window of its words occurs verbatim. The benchmark
is the query set: it goes to the tasks in blocks of bounded size, and the
documents never move.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import text_slices
from shoplens.llm.suffixes import suffix_array, find

#: Words of the benchmark that tasks search at a time.
BLOCK_WORDS = 2_000_000

# ASCII letters in lower case, digits and all bytes of other characters make words.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def benchmark_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters (folded to lower case), digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass
class Windows:
    """The distinct windows of a block of benchmark items."""

    vocabulary: dict[bytes, int]  # word -> code from 1
    codes: np.ndarray  # a row per window, padded with 0
    lengths: np.ndarray
    items: list[list[str]]  # ids of the items that hold the window


def benchmark_windows(items: Iterable[tuple[str | None, list[bytes]]], window: int) -> Windows:
    """Windows of ``window`` consecutive words; a shorter item is one window."""
    vocabulary: dict[bytes, int] = {}
    found: dict[tuple[int, ...], set[str]] = {}
    for item, words in items:
        codes = tuple(vocabulary.setdefault(w, len(vocabulary) + 1) for w in words)
        for start in range(max(1, len(codes) - window + 1)):
            found.setdefault(codes[start : start + window], set()).update([] if item is None else [item])
    codes = np.zeros((len(found), window), np.int64)
    for row, key in enumerate(found):
        codes[row, : len(key)] = key
    return Windows(vocabulary, codes, np.array([len(k) for k in found]), [sorted(x) for x in found.values()])


def occurrences(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a window and a place in ``words`` (codes; 0: not in the benchmark) where it occurs."""
    width, shortest = windows.codes.shape[1], int(windows.lengths.min())
    # Only runs of benchmark words that are long enough can hold a window.
    edges = np.flatnonzero(np.diff(np.concatenate([[False], words > 0, [False]]).astype(np.int8)))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    starts, sizes = starts[sizes >= shortest], sizes[sizes >= shortest]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The runs end to end, with a 0 after each.
    into = np.cumsum(sizes + 1) - sizes - 1
    where = np.arange(int((sizes + 1).sum())) + np.repeat(starts - into, sizes + 1)
    text = words[np.minimum(where, len(words) - 1)]
    text[into + sizes] = 0
    order, _ = suffix_array(text, width)
    low, high = find(np.concatenate([text, np.zeros(width, text.dtype)]), order, windows.codes, windows.lengths)
    counts = high - low
    which = np.repeat(np.arange(len(counts)), counts)
    inner = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    return which, where[order[low[which] + inner]]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if words := benchmark_words(text):
            block.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _merged(starts: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """The union of half-open ranges as disjoint ranges."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate([[True], starts[1:] > ends[:-1]])
    last = np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[new], ends[last], strict=True)]


def _search(batches: Iterable[pa.RecordBatch], windows: Windows, keep_text: bool) -> Iterator[pa.RecordBatch]:
    code = windows.vocabulary.get
    for batch in text_slices(batches):
        codes = [np.array([code(w, 0) for w in benchmark_words(t)], np.int64) for t in batch.column("text").to_pylist()]
        counts = np.array([len(c) for c in codes])
        first = np.cumsum(counts + 1) - counts - 1  # a 0 after each document keeps windows inside it
        spans = batch.column("spans").to_pylist() if "spans" in batch.schema.names else [[] for _ in codes]
        items = batch.column("items").to_pylist() if "items" in batch.schema.names else [[] for _ in codes]
        if len(windows.lengths):
            which, at = occurrences(np.concatenate([x for c in codes for x in (c, [0])]), windows)
            order = np.argsort(at, kind="stable")
            which, at = which[order], at[order]
            rows = np.searchsorted(first, at, "right") - 1
            for row in np.unique(rows):
                own = slice(*np.searchsorted(rows, [row, row + 1]))
                known = spans[row]
                starts = np.concatenate([at[own] - first[row], [s["start"] for s in known]])
                ends = np.concatenate([at[own] - first[row] + windows.lengths[which[own]], [s["end"] for s in known]])
                spans[row] = _merged(starts.astype(np.int64), ends.astype(np.int64))
                items[row] = sorted({i for w in np.unique(which[own]) for i in windows.items[w]}.union(items[row]))
        columns = {
            "doc_id": batch.column("doc_id"), "n_words": pa.array(counts, pa.int64()),
            "spans": pa.array(spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))),
            "items": pa.array(items, pa.list_(pa.string())),
        }
        yield pa.record_batch(columns | ({"text": batch.column("text")} if keep_text else {}))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents repeat the benchmark, and which items.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns
    are ignored. Looks for any ``window`` consecutive words of an item, or a
    shorter item's whole text. Returns per row of ``docs`` doc_id, n_words,
    spans (disjoint half-open runs of the document's words inside occurrences)
    and items (ids as strings, sorted, without repeats). Null and empty texts
    have no words. Items without words are never found; an item without an id
    is found but not listed. An empty benchmark matches nothing.
    """
    sc = docs.sparkSession.sparkContext
    blocks = [sc.broadcast(benchmark_windows(b, window)) for b in _blocks(benchmark)]
    blocks = blocks or [sc.broadcast(benchmark_windows([], window))]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, spans array<struct<start:long,end:long>>, items array<string>"
    found = docs.select("doc_id", "text")
    for block in blocks:
        more = block is not blocks[-1]
        found = found.mapInArrow(
            lambda batches, block=block, more=more: _search(batches, block.value, more), schema + ", text string" * more
        )
    return found


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in benchmark passages of ten words, and of which items."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return benchmark_matches(docs, benchmark).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The rows of ``docs`` that repeat no benchmark window.

    ``docs`` needs a unique doc_id. Only the ids of affected documents are
    joined back, so a large corpus moves only if those ids are too many to
    send to every task.
    """
    hit = benchmark_matches(docs, benchmark, window).filter(F.size("spans") > 0).select("doc_id")
    return docs.join(hit, "doc_id", "left_anti")
