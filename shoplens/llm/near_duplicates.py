"""Exact similarity join of documents by the Jaccard similarity of their shingles.

The join is aware of sizes. For small sets it enumerates subsets of a fixed
size: sets that are similar share one. That costs a signature for each subset,
so from the size on where splitting a set into parts needs fewer signatures per
shingle, parts are used instead: of one part more than similar sets may differ
in shingles, one must be equal in both. Parts leave out shingles of lines and
passages that very many documents have, as these would tie unrelated documents
together. Documents with a common signature form families. A family's sets meet
in tasks of bounded size, where each set scans the inverted lists of its
shingles; that finds every link. Only a spanning forest of the links leaves a
task, never all pairs. Of documents with equal sets, only the first takes part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shoplens.llm.batches import text_slices
from shoplens.llm.components import connected_components
from shoplens.llm.passages import bundles, unbundled
from shoplens.session import new_work_dir

_U = np.uint64
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Sets of a family that meet in one task at most.
TILE = 2000
#: Shingles are counted by this many classes of hashes, in blocks.
CLASSES, BLOCKS = 1 << 21, 64


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    values = (values ^ _U(seed * 0x9E3779B97F4A7C15 % (1 << 64))) * _U(0xD6E8FEB86659FD93)
    values ^= values >> _U(32)
    values *= _U(0xD6E8FEB86659FD93)
    return values ^ values >> _U(32)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words; fewer words are one shingle, none give an empty set.

    Words are runs without blanks and ASCII control white space, with A to Z
    in lower case.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    if not words:
        return np.zeros(0, _U)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), _U, len(words))
    size = min(size, len(codes))
    out = np.full(len(codes) - size + 1, size, _U)
    for i in range(size):
        out = mixed(out + codes[i : len(codes) - size + 1 + i], i + 1)
    return np.unique(out)


def crowded(counts: np.ndarray) -> np.ndarray:
    """Marks classes with far more shingles than others, so that a single shingle must be very common."""
    usual = float(np.median(counts))
    return counts > usual + 8 * usual**0.5 + 30


class Signatures:
    """Signatures of which any two sets with at least the given similarity share one."""

    def __init__(self, similarity: Fraction) -> None:
        self.similarity = similarity
        # Ranges of sizes: similar sets lie in the same or in neighbouring ones.
        self.starts = [1]
        while self.starts[-1] < 1 << 40:
            self.starts.append(int(self.starts[-1] / similarity) + 1)
        # Subsets pay while leaving one shingle out is enough, and cost less than two signatures for each part of ten.
        self.light = next(n for n in count(1) if self.missing(n + 1) > 1 or n > 40)
        self.heavy_from = -(-(self.light + 1) * similarity.numerator // similarity.denominator)

    def missing(self, size: int) -> int:
        """Shingles of a set of this size that a similar set of at most this size may lack."""
        return int(size * (1 - self.similarity))

    def parts(self, group: int) -> int:
        """One more than the differences between a set of this range and a similar one that isn't smaller."""
        return int((self.starts[group + 1] - 1) * (1 / self.similarity - 1)) + 1

    def of(self, items: np.ndarray, rare: np.ndarray | None = None) -> np.ndarray:
        """Signatures of a set. ``rare`` marks the items that parts are made of, by a rule that is the same for all sets."""
        size, found = len(items), []
        if not size:
            return items
        if size <= self.light:
            total = mixed(items).sum(dtype=_U)
            found.append(mixed(np.array([total]), 3 * size))
            if self.missing(size):
                found.append(mixed(total - mixed(items), 3 * (size - 1)))
        if size >= self.heavy_from:
            kept = items if rare is None else items[rare]
            # Similar sets have at least this many of the kept items in common. With few of them, parts are made several
            # times; with hardly any, parts of all items are signed as well. The set with more of them decides for both.
            common = len(kept) - self.missing(size)
            found += self.parts_of(kept, size, min(4, -(-40 // max(common, 1))) if len(kept) < size else 1)
            if common < 10 and len(kept) < size:
                found += self.parts_of(items, size, 1)
        return np.concatenate(found)

    def parts_of(self, items: np.ndarray, size: int, times: int) -> Iterator[np.ndarray]:
        own = int(np.searchsorted(self.starts, size, "right")) - 1
        for group in (own, own - 1)[: 1 + (own > 0)]:
            parts = self.parts(group)
            # An empty part says nothing about a set. In case that two sets agree in empty parts alone, sets with such
            # parts are split anew, so often that the chance of agreeing in no other part is below that of equal hashes.
            for again in range(max(times, -(-40 // parts))):
                place = (mixed(items, 7 + 100 * again) % _U(parts)).astype(np.int64)
                sums = np.zeros(parts, _U)
                np.add.at(sums, place, mixed(items, 8))
                filled = np.bincount(place, minlength=parts) > 0
                yield mixed(sums + np.arange(parts, dtype=_U), 3 * group + 1 + 1000 * again)[filled]
                if filled.all():
                    break


def forest(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """For each set the first one that it is connected to by links. Equal sets are linked."""
    sizes = np.array([len(s) for s in sets])
    items = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(items, kind="stable")
    new = np.concatenate([[True], items[order][1:] != items[order][:-1]])
    lists, starts = owner[order], np.flatnonzero(new)
    number = np.empty(len(items), np.int64)
    number[order] = np.cumsum(new) - 1
    lengths = np.diff(np.append(starts, len(items)))
    roots, first = np.arange(len(sets)), np.cumsum(sizes) - sizes
    for i in range(1, len(sets)):
        own = number[first[i] : first[i] + sizes[i]]
        own = own[lengths[own] > 1]
        n = lengths[own]
        at = np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        common = np.bincount(lists[at], minlength=i)[:i]
        union = sizes[i] + sizes[:i] - common
        linked = roots[:i][common * similarity.denominator >= similarity.numerator * union]
        if len(linked):
            joined = np.unique(linked)
            least = min(i, joined[0])
            roots[i] = least
            if len(joined) > 1:
                roots[: i + 1][np.isin(roots[: i + 1], joined)] = least
    return roots


def shingle_classes(items: np.ndarray) -> np.ndarray:
    return (items % _U(CLASSES)).astype(np.int64)


def common_classes(counts: DataFrame) -> np.ndarray:
    """Marks the crowded classes, given counts (task, block, counts) of every task.

    What reaches Spark's driver is one bit for each class, whatever the input's size.
    """
    def add(table: pa.Table, kind: str = "<i8") -> np.ndarray:
        return np.sum([np.frombuffer(c, kind) for c in table.column("counts").to_pylist()], 0, np.int64)

    def total(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"block": table.column("block")[:1], "counts": pa.array([add(table, "<u4").tobytes()], pa.binary())})

    def mark(table: pa.Table) -> pa.Table:
        return pa.table({"block": table.column("block")[:1], "marks": pa.array([np.packbits(crowded(add(table))).tobytes()], pa.binary())})

    # In two steps, so that a group stays small with any number of tasks.
    some = counts.groupBy("block", F.pmod("task", F.lit(512)).alias("share")).applyInArrow(total, "block int, counts binary")
    marks = {r["block"]: r["marks"] for r in some.groupBy("block").applyInArrow(mark, "block int, marks binary").collect()}
    none = bytes(CLASSES // BLOCKS // 8)
    return np.unpackbits(np.frombuffer(b"".join(bytes(marks.get(b, none)) for b in range(BLOCKS)), np.uint8)).astype(bool)


def near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Documents by groups of near duplicates.

    ``docs`` has doc_id, a unique integer, and text; other columns are ignored.
    Two documents are linked if their shingles of ``words`` words have a
    Jaccard similarity of at least ``percent`` hundredths. Returns per row
    doc_id, n_shingles, and component_id: the smallest doc_id that it is
    connected to. Documents without words are linked with nothing.
    """
    spark = docs.sparkSession
    similarity = Fraction(percent, 100)
    parts = int(1.5 * int(spark.conf.get("spark.sql.shuffle.partitions"))) | 1
    kind, id_type = docs.schema["doc_id"].dataType.simpleString(), to_arrow_type(docs.schema["doc_id"].dataType)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and digest of every set, and at last the task's counts of shingles by class."""
        counts = np.zeros(CLASSES, np.int64)
        for batch in text_slices(batches):
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            counts += np.bincount(shingle_classes(np.concatenate(sets)), minlength=CLASSES)
            none = pa.nulls(len(sets))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "block": none.cast(pa.int32()), "counts": none.cast(pa.binary())})
        if counts.any():
            none = pa.nulls(BLOCKS)
            yield pa.record_batch({
                "doc_id": none.cast(id_type), "n_shingles": none.cast(pa.int64()), "digest": none.cast(pa.binary()),
                "block": pa.array(range(BLOCKS), pa.int32()), "counts": pa.array([c.astype("<u4").tobytes() for c in np.split(counts, BLOCKS)], pa.binary())})

    path = new_work_dir(spark, "shingle-sets")
    docs.select("doc_id", "text").mapInArrow(measure, f"doc_id {kind}, n_shingles long, digest binary, block int, counts binary").withColumn(
        "task", F.spark_partition_id()).write.parquet(path, compression="zstd")
    measured = spark.read.parquet(path)
    common = common_classes(measured.filter("block is not null").select("task", "block", "counts"))
    sized = measured.filter("block is null").select("doc_id", "n_shingles", "digest")
    firsts = sized.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").cast("long").alias("first"))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signatures = Signatures(similarity)
        for batch in text_slices(batches):
            sets = [shingles(t, words) for t in batch.column("text").to_pylist()]
            found = [signatures.of(s, ~common[shingle_classes(s)]) for s in sets]
            sizes = [len(f) for f in found]
            doc = np.repeat(np.array(batch.column("doc_id").to_pylist(), np.int64), sizes)
            every = np.concatenate(found)
            least = np.repeat(np.array([f.min() if len(f) else 0 for f in found], _U), sizes)
            yield bundles((every % _U(parts)).astype(np.int64), {
                "doc": np.where(every == least, doc, 0), "kin": (least >> _U(16)).astype("<i8"),
                "signature": (every >> _U(16)).astype("<u4"), "more": (every >> _U(48)).astype("<u2")})

    def meet(table: pa.Table) -> pa.Table:
        """Each document with its kin, and an edge from each kin to the smallest one with the same signature."""
        doc, kin = unbundled(table, "doc", "<i8"), unbundled(table, "kin", "<i8")
        signature = unbundled(table, "more", "<u2").astype(np.int64) << 32 | unbundled(table, "signature", "<u4")
        own = kin == signature
        order = np.lexsort((kin, signature))
        k, s = kin[order], signature[order]
        leader = np.maximum.accumulate(np.where(np.concatenate([[True], s[1:] != s[:-1]]), np.arange(len(s)), 0)) if len(s) else order
        edges = np.unique(np.stack([k, k[leader]], 1)[k != k[leader]], axis=0)
        return pa.table({
            "doc": pa.concat_arrays([pa.array(doc[own], pa.int64()), pa.nulls(len(edges), pa.int64())]),
            "a": pa.array(np.concatenate([kin[own], edges[:, 0]]), pa.int64()),
            "b": pa.concat_arrays([pa.nulls(int(own.sum()), pa.int64()), pa.array(edges[:, 1], pa.int64())])})

    # Documents with the same smallest signature are kin. They are of one family anyway, so only kin are compared with
    # kin: copies, and most near copies, would otherwise meet again at each signature that they share.
    signed = docs.select("doc_id", "text").mapInArrow(sign, "key long, doc binary, kin binary, signature binary, more binary")
    path = new_work_dir(spark, "signature-kin")
    signed.groupBy("key").applyInArrow(meet, "doc long, a long, b long").write.parquet(path)
    met = spark.read.parquet(path)
    joined = connected_components(met.filter("b is not null").select("a", "b")).withColumnRenamed("id", "a")
    kin = met.filter("b is null").join(firsts, F.col("doc") == F.col("first"), "left_semi").select("doc", "a")
    families = kin.join(joined, "a", "left").select(F.col("doc").alias("id"), F.coalesce("component", "a").alias("component"))

    # A large family is cut into chunks, and each pair of chunks meets in a task.
    chunks = families.groupBy("component").agg(F.count("*").alias("n")).filter("n > 1").select(
        "component", F.ceil(F.col("n") / (TILE // 2)).alias("chunks"))
    placed = families.join(chunks, "component").withColumn("own", F.pmod(F.xxhash64("id"), "chunks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("chunks") - 1, F.lit(0).cast("long"))))
    tiles = placed.withColumn("other", other).select(
        F.col("id").alias("doc_id"), "component", F.least("own", "other").alias("row"), F.greatest("own", "other").alias("column"))
    tiles = tiles.groupBy("doc_id").agg(F.collect_set(F.struct("component", "row", "column")).alias("tiles"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sets = [shingles(t, words).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "tiles": batch.column("tiles"), "items": pa.array(sets, pa.binary())})

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids = np.array(table.column("doc_id").to_pylist(), np.int64)
        roots = forest([np.frombuffer(s, _U) for s in table.column("items").to_pylist()], similarity)
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(ids[roots], pa.int64())})

    tile_type = "array<struct<component:long,row:long,column:long>>"
    # The tiles grow with the documents, so they aren't broadcast at any size.
    sets = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(tiles.hint("merge"), "doc_id").mapInArrow(
        cut, f"doc_id long, tiles {tile_type}, items binary")
    links = sets.select("doc_id", "items", F.inline("tiles")).groupBy("component", "row", "column").applyInArrow(link, "a long, b long")
    groups = connected_components(links)

    named = firsts.join(groups, firsts["first"] == groups["id"], "left").select("digest", F.coalesce("component", "first").alias("component"))
    return sized.join(named, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their runs of three words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=90)
