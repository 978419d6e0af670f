"""Packing of documents into training sequences, in their order.

A task lays its documents' tokens end to end and chooses where to cut them by
dynamic programming. The cost of a sequence is its padding plus a penalty for
what the cut at its end breaks: nothing at the end of a document, little at the
end of a sentence, more inside one. The best start for each end lies in a
window that only moves forward, so a monotone queue keeps the search linear.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.batches import load_tokenizer, text_slices, tokenizer_words

#: Padding that is accepted to avoid a cut at a sentence's end, or inside a sentence.
SENTENCE_PENALTY, WORD_PENALTY = 2, 24
#: Tokens after which a cut inside a long sentence is considered.
LONGEST_UNCUT = 64
#: Words whose token ids a worker keeps before it starts anew.
CACHE_SIZE = 800_000
#: Marks that are encoded apart from the word before them, so that fewer different words are encoded.
MARKS = '!"#$%&*+,-./:;?@'
#: Tokens that a task holds before it writes the sequences that are settled.
SETTLE_TOKENS = 1 << 20


def _stem(word: str) -> str:
    """``word`` without the marks after its last letter or digit, where its tokens always end; in lower case if ASCII."""
    stem = word.rstrip(MARKS)
    if not stem[-1:].isalnum():
        return word
    return stem.lower() if stem.isascii() else stem


class WordEncoder:
    """Encodes texts by their words, for vocabularies that drop white space."""

    def __init__(self, path: str) -> None:
        self._tokenizer = load_tokenizer(path)
        if len(self._tokenizer.encode("a  b", add_special_tokens=False)) != 2:
            raise ValueError(f"{path} doesn't drop white space")
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._parts: dict[str, bytes] = {"": b""}
        marks = {i for t, i in self._tokenizer.get_vocab().items() if t.removesuffix("</w>")[-1:] in (".", "!", "?")}
        self.ends_sentence = np.isin(np.arange(self._tokenizer.get_vocab_size()), sorted(marks))

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit numbers, without special tokens."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text; words that are new to the worker are encoded together."""
        words = [tokenizer_words(t) for t in texts]
        if len(self._known) > CACHE_SIZE:
            self._known.clear()
            self._parts = {"": b""}
        self._learn(set().union(*words).difference(self._known))
        known = self._known.__getitem__
        return (np.frombuffer(b"".join(map(known, w)), "<u4") for w in words)

    def _learn(self, words: set[str]) -> None:
        parts = self._parts
        split = [(w, stem, w[len(stem) :]) for w in words for stem in (_stem(w),)]
        unknown = {p for _, *both in split for p in both}.difference(parts)
        # Normalizing and splitting leave lower-case ASCII letters as they are, so the model can take these at once.
        plain = [p for p in unknown if p.isascii() and p.isalpha() and p.islower()]
        for part in plain:
            parts[part] = array("I", [t.id for t in self._model.tokenize(part)]).tobytes()
        others = list(unknown.difference(plain))
        for part, encoding in zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            parts[part] = array("I", encoding.ids).tobytes()
        for word, stem, marks in split:
            self._known[word] = parts[stem] + parts[marks]


@lru_cache(1)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def cut_places(ids: np.ndarray, ends_sentence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where one document may be cut, as counts of ids before the cut, and the penalties.

    The last place is the document's end. Sentences longer than
    ``LONGEST_UNCUT`` tokens also get places inside them.
    """
    places = np.union1d(np.flatnonzero(ends_sentence[ids]) + 1, [len(ids)])
    gaps = np.diff(places, prepend=0)
    long = gaps > LONGEST_UNCUT
    inner = [np.arange(p - g + LONGEST_UNCUT, p, LONGEST_UNCUT) for p, g in zip(places[long], gaps[long], strict=True)]
    every = np.concatenate([places, *inner])
    penalties = np.full(len(every), WORD_PENALTY)
    penalties[: len(places)] = SENTENCE_PENALTY
    penalties[len(places) - 1] = 0
    order = np.argsort(every, kind="stable")
    return every[order], penalties[order]


def choose_cuts(places: list[int], penalties: list[int], size: int) -> list[int]:
    """The cheapest ends of sequences of at most ``size`` tokens, from 0 to the last place.

    Places rise by at most ``size``. The last sequence's padding counts too.
    """
    best, start = [0], [0]
    places = [0, *places]
    queue = deque([0])  # starts in order of place, with rising cost
    for end in range(1, len(places)):
        at = places[end]
        while places[queue[0]] < at - size:
            queue.popleft()
        start.append(queue[0])
        # cost + place is what differs between starts: padding is size - (at - place)
        best.append(best[queue[0]] + places[queue[0]] + size - at + penalties[end - 1])
        key = best[end] + at
        while queue and best[queue[-1]] + places[queue[-1]] >= key:
            queue.pop()
        queue.append(end)
    cuts, end = [], len(places) - 1
    while end:
        cuts.append(places[end])
        end = start[end]
    return cuts[::-1]


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Pack the tokens of all documents into sequences of at most ``size``.

    ``docs`` has doc_id and text; other columns are ignored. Every document is
    its ids followed by ``end_id``, so null and empty texts are that id alone.
    Documents keep the order in which a partition holds them, and each
    partition fills sequences of its own. Returns one row per piece: doc_id,
    start (ids of the document before it), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit numbers), doc_tokens, sequence_id, offset.
    Repeated rows are packed as often as they occur.
    """

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer), TaskContext.get().partitionId() << 32
        waiting: list[tuple[object, int, np.ndarray]] = []  # doc_id, ids before, the rest of its ids
        held = sequence = 0

        def settle(last: bool) -> pa.RecordBatch:
            nonlocal waiting, held, sequence
            base, places, penalties = 0, [], []
            for _, _, ids in waiting:
                at, cost = cut_places(ids, encoder.ends_sentence)
                places += (at + base).tolist()
                penalties += cost.tolist()
                base += len(ids)
            cuts = choose_cuts(places, penalties, size)
            if not last:
                cuts = cuts[:-8]  # what comes next may still change these
            rows, place, rest = [], 0, iter(waiting)
            doc, before, ids = next(rest)
            total = before + len(ids)
            for cut in cuts:
                offset = 0
                while place < cut:
                    if not len(ids):
                        doc, before, ids = next(rest)
                        total = before + len(ids)
                    n = min(len(ids), cut - place)
                    rows.append((doc, before, n, zlib.crc32(ids[:n].tobytes()), total, task + sequence, offset))
                    before, ids, place, offset = before + n, ids[n:], place + n, offset + n
                sequence += 1
            waiting = [x for x in [(doc, before, ids), *rest] if len(x[2])]
            held = base - place
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        types = None
        for batch in text_slices(batches):
            types = [batch.schema.field("doc_id").type] + [pa.int64()] * 6
            encoded = encoder.encode_all([t or "" for t in batch.column("text").to_pylist()])
            for doc, found in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids = np.append(found, np.uint32(end_id)).astype("<u4")
                waiting.append((doc, 0, ids))
                held += len(ids)
                if held >= max(SETTLE_TOKENS, 64 * size):
                    yield settle(last=False)
        if waiting:
            yield settle(last=True)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
