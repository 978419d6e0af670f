"""Documents rearranged so that a model learns to fill in their middle.

A document is a piece table: descriptors of spans in buffers that never change,
which are the text itself and the sentinels. A cut splits a descriptor, an
arrangement permutes descriptors and puts sentinels between them, and a hash
reads the spans where they lie. Only the finished output is copied together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.batches import text_slices

PREFIX, SUFFIX, MIDDLE = SENTINELS = b"<P>", b"<S>", b"<M>"
#: For each form the parts in their new order: 0 is the prefix, 1 the middle, 2 the suffix. Each has its sentinel before it.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARKS = {0: PREFIX, 1: MIDDLE, 2: SUFFIX}

BLANK = np.zeros(256, bool)
BLANK[[*range(9, 14), 32]] = True


@dataclass(frozen=True)
class Piece:
    """Bytes ``start`` to ``end`` of a buffer."""

    buffer: memoryview
    start: int
    end: int

    def bytes(self) -> memoryview:
        return self.buffer[self.start : self.end]


@dataclass(frozen=True)
class PieceTable:
    pieces: tuple[Piece, ...]

    @classmethod
    def of(cls, data) -> PieceTable:
        view = memoryview(data)
        return cls((Piece(view, 0, len(view)),))

    def cut(self, at: int) -> PieceTable:
        """With a boundary after the first ``at`` bytes, which may leave an empty piece."""
        out, before = [], 0
        for n, piece in enumerate(self.pieces):
            size = piece.end - piece.start
            if at <= before + size:
                middle = piece.start + at - before
                halves = Piece(piece.buffer, piece.start, middle), Piece(piece.buffer, middle, piece.end)
                return PieceTable((*out, *halves, *self.pieces[n + 1 :]))
            out.append(piece)
            before += size
        raise ValueError(f"there are only {before} bytes")

    def permuted(self, order: Iterable[int]) -> PieceTable:
        return PieceTable(tuple(self.pieces[n] for n in order))

    def marked(self, marks: Iterable[bytes]) -> PieceTable:
        """With one of ``marks`` before each piece."""
        return PieceTable(tuple(p for mark, piece in zip(marks, self.pieces, strict=True) for p in (*PieceTable.of(mark).pieces, piece)))

    def sha256(self) -> str:
        found = hashlib.sha256()
        for piece in self.pieces:
            found.update(piece.bytes())
        return found.hexdigest()

    def joined(self) -> bytes:
        return b"".join(piece.bytes() for piece in self.pieces)


def token_ends(data: bytes) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or white space at the end of a text."""
    blank = BLANK[np.frombuffer(data, np.uint8)]
    ends = np.flatnonzero(~blank & np.append(blank[1:], True)) + 1 if len(blank) else np.zeros(0, np.int64)
    return np.append(ends, len(data)) if len(blank) and blank[-1] else ends


def characters(piece: Piece) -> int:
    """Code points of a piece: its bytes but for those that continue one."""
    return int(np.count_nonzero(np.frombuffer(piece.bytes(), np.uint8) & 0xC0 != 0x80))


@dataclass(frozen=True)
class Draw:
    """How documents are rearranged: ``share`` percent of them, ``spm`` percent of those with the suffix first."""

    seed: int = 42
    share: int = 50
    spm: int = 80

    def arranged(self, doc_id, data: bytes) -> tuple[PieceTable, int, str, int | None, int | None]:
        """The table of the output, tokens, form, and characters of prefix and middle."""
        drawn = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        first, second, rearrange, suffix_first = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
        ends, whole = token_ends(data), PieceTable.of(data)
        if not data or rearrange % 100 >= self.share or any(mark in data for mark in SENTINELS):
            return whole, len(ends), "plain", None, None
        low, high = (int(ends[n - 1]) if n else 0 for n in sorted((first % (len(ends) + 1), second % (len(ends) + 1))))
        parts = whole.cut(low).cut(high)
        form = "spm" if suffix_first % 100 < self.spm else "psm"
        order = ORDERS[form]
        return (
            parts.permuted(order).marked(MARKS[n] for n in order), len(ends), form,
            characters(parts.pieces[0]), characters(parts.pieces[1]),
        )


def restored(output: bytes, form: str) -> PieceTable:
    """The text that an output of this form was made of."""
    table = PieceTable.of(output)
    if form == "plain":
        return table
    order = ORDERS[form]
    for mark in (MARKS[n] for n in order):
        at = output.index(mark)
        table = table.cut(at).cut(at + len(mark))
    parts = PieceTable(table.pieces[2::2])  # behind the sentinels
    return parts.permuted(order.index(n) for n in range(3))


def fill_in_middle(docs: DataFrame, draw: Draw = Draw()) -> DataFrame:
    """Rearrange part of the documents as prefix, suffix and middle, each behind its sentinel.

    ``docs`` has doc_id and text; other columns are ignored. The draw depends on
    the doc_id and the seed alone, so equal rows get equal results; a null
    doc_id draws like an empty one. Null and empty texts, and texts that hold a
    sentinel, stay as they are. Cuts fall between tokens, anywhere in the whole
    text. Memory in a task follows its longest text.

    Returns per row doc_id, n (tokens), form (plain, psm or spm), prefix_chars
    and middle_chars (null if plain), output and output_sha256.
    """

    def rearrange(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, rows = batch.column("doc_id"), []
            for doc_id, data in zip(ids.to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                table, *facts = draw.arranged(doc_id, data or b"")
                rows.append((*facts, table.joined(), table.sha256()))
            n, form, prefix, middle, output, digest = zip(*rows, strict=True)
            yield pa.record_batch([
                ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                pa.array(output, pa.binary()).cast(pa.string()), pa.array(digest),
            ], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string")


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """Add ``text``: the original, rebuilt from form and output alone, neither of which may be null."""
    rearranged = rearranged.drop("text")

    def rebuild(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "output"):
            outputs = batch.column("output").cast(pa.binary()).to_pylist()
            texts = [restored(o, f).joined() for o, f in zip(outputs, batch.column("form").to_pylist(), strict=True)]
            yield batch.append_column("text", pa.array(texts, pa.binary()).cast(pa.string()))

    return rearranged.mapInArrow(rebuild, T.StructType([*rearranged.schema.fields, T.StructField("text", T.StringType())]))


def fill_in_middle_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form for fill-in-the-middle training, with hashes of the output and of the text rebuilt from it."""
    found = restore_texts(fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet")))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))
