"""Finding passages that documents share with earlier ones, exactly and at scale.

A passage is a window of consecutive codes (bytes or words). Every window has an
anchor: the run of a few codes in it whose hash is smallest. Equal windows have
equal anchors, so documents need to meet only where their anchors do:

1. Each document sends the hash of each anchor, and of the context that all
   windows with this anchor cover, to a block chosen by the anchor. Short hashes
   of the anchor's sides go with them: a window with this anchor holds at least
   half of its other codes on one side of it.
2. A block finds contexts that an earlier document has in full, and different
   contexts of one anchor that have a side in common, which may agree in part.
3. Only the latter contexts are sent as they are, and a matcher compares the
   windows in them. Those of one anchor meet in one group. If they are very many,
   they are dealt out over all groups instead.
4. A window of such a crowd that is new in its group meets its equals from other
   groups by its hash. At most one document per group is left to compare there.
5. The spans found go back to the documents.

Documents are grouped by id for steps 3 and 5; a group is as large as a shuffle
partition. Bundles of numpy columns travel as binary values, a row per task and
destination, so a hot passage adds bytes to a row and not rows to a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.batches import text_slices

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Different contexts of one anchor that may be compared in one group.
CROWD = 20_000
# What a document is told about a context: an earlier one has it in full, or it is to be compared, alone or in a crowd.
_FULL, _PARTIAL, _CROWDED = range(3)


@dataclass(frozen=True)
class Windows:
    """How texts are read: into codes of type ``kind``, compared in windows of ``size`` codes with anchors of ``gram``."""

    codes: Callable[[str], np.ndarray]
    kind: str
    size: int
    gram: int


class RollingHash:
    """Hashes of any stretch of an array of codes in constant time."""

    def __init__(self, codes: np.ndarray) -> None:
        powers = np.full(len(codes) + 1, _BASE, _U)
        self._inverse = np.full(len(codes) + 1, _INVERSE, _U)
        powers[0] = self._inverse[0] = 1
        np.cumprod(self._inverse, out=self._inverse)
        values = codes.astype(_U) + _U(1)
        self._sums = np.concatenate([np.zeros(1, _U), np.cumsum(values * np.cumprod(powers)[:-1])])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self._sums[ends] - self._sums[starts]) * self._inverse[starts]
        found ^= found >> _U(32)
        found *= _U(0xD6E8FEB86659FD93)
        return found ^ found >> _U(29)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


@dataclass
class Anchors:
    """The anchors of several texts: owner, range of codes that their windows cover, and hashes.

    ``left`` and ``right`` stand for the anchor with the codes beside it, as many as
    every window has on one side at least; 0 if the context has fewer there.
    """

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    context: np.ndarray
    left: np.ndarray
    right: np.ndarray


def find_anchors(texts: list[np.ndarray], windows: Windows) -> Anchors:
    """Anchors in order of texts and places. Texts shorter than a window have none; ranges count from the text's start."""
    sizes = np.array([len(t) for t in texts], np.int64)
    none = np.zeros(0, np.int64)
    if sizes.max(initial=0) < windows.size:
        return Anchors(none, none, none, *[none.astype(_U)] * 2, *[none.astype("<u4")] * 2)
    codes = np.concatenate(texts)
    hashes = RollingHash(codes)
    grams = np.arange(len(codes) - windows.gram + 1)
    width = windows.size - windows.gram + 1
    # Half of a key is the hash, half the place: of equal hashes in a window the first one counts.
    every = hashes.of(grams, grams + windows.gram)
    least = _smallest(every & _U(0xFFFFFFFF << 32) | grams.astype(_U), width)
    first = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + windows.size <= (first + sizes)[owner])
    at = (least[starts] & _U(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (owner[starts[1:]] != owner[starts[:-1]])]))
    last = np.append(new[1:], len(starts)) - 1
    begin, end = starts[new], starts[last] + windows.size
    owners = owner[begin]
    # Contexts are equal only if the anchor stands at the same place in them.
    place = at[new]
    context = hashes.of(begin, end) + (place - begin).astype(_U)
    half = (windows.size - windows.gram + 1) // 2

    def side(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        found = hashes.of(np.maximum(start, begin), np.minimum(stop, end)) >> _U(32)
        return np.where((start >= begin) & (stop <= end), np.maximum(found, _U(1)), _U(0)).astype("<u4")

    left, right = side(place - half, place + windows.gram), side(place, place + windows.gram + half)
    return Anchors(owners, begin - first[owners], end - first[owners], every[place], context, left, right)


# Bundles: numpy columns split by a key, a row per key.


def bundles(keys: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    parts = {n: [p.tobytes() for p in np.split(c[order], cuts[1:])] if len(keys) else [] for n, c in columns.items()}
    return pa.record_batch({"key": pa.array(keys[cuts], pa.int64())} | {n: pa.array(p, pa.binary()) for n, p in parts.items()})


def unbundled(table: pa.Table | pa.RecordBatch, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x or b"" for x in table.column(name).to_pylist()), kind)


def bundled_ids(keys: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Ids for the rows of ``bundles``, as steps from one to the next.

    The first bytes of all steps come first, then the second ones, and so on. So ids in order compress to about a byte.
    """
    order = np.argsort(keys, kind="stable")
    keys, ids = keys[order], ids[order]
    cuts = np.flatnonzero(_first_of_runs(keys))
    steps = np.diff(ids, prepend=0)
    steps[cuts] = ids[cuts]
    rows = np.split(steps.astype("<i8").view("<u1").reshape(-1, 8), cuts[1:]) if len(cuts) else []
    return pa.array([r.T.tobytes() for r in rows], pa.binary())


def unbundled_ids(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    rows = [np.frombuffer(x or b"", "<u1").reshape(8, -1).T.copy().view("<i8").ravel() for x in table.column(name).to_pylist()]
    return np.concatenate([np.zeros(0, np.int64), *(np.cumsum(r) for r in rows)])


def _schema(*names: str) -> str:
    return ", ".join(["key long", *(f"{n} binary" for n in names)])


def _first_of_runs(*columns: np.ndarray) -> np.ndarray:
    """Marks rows that differ from the row before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _shared(anchor: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Marks rows whose side another row of the same anchor has too."""
    _, group, counts = np.unique(anchor.astype(_U) << _U(32) | side, return_inverse=True, return_counts=True)
    return (side > 0) & (counts[group] > 1)


def compare_contexts(
    doc: np.ndarray, anchor: np.ndarray, context: np.ndarray, left: np.ndarray, right: np.ndarray, crowd: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Rows of contexts that a smaller document has too or that are to be compared in part, and which of these it is.

    Different contexts of an anchor can agree in part only if they share a side. More than ``crowd`` such contexts are crowded.
    """
    order = np.lexsort((doc, context, anchor))
    d, a, c = doc[order], anchor[order], context[order]
    new_context, new_anchor = _first_of_runs(a, c), _first_of_runs(a)
    leader = np.maximum.accumulate(np.where(new_context, np.arange(len(d)), 0))
    group = np.cumsum(new_anchor) - 1
    repeated = d > d[leader]
    leaders = np.flatnonzero(new_context)
    partial = np.zeros(len(d), bool)
    partial[leaders] = _shared(a[leaders], left[order][leaders]) | _shared(a[leaders], right[order][leaders])
    several = np.bincount(group, partial)[group] if len(d) else np.zeros(0)
    kept = repeated | partial
    return order[kept], np.where(repeated, _FULL, np.where(several > crowd, _CROWDED, _PARTIAL))[kept]


def equal_windows(doc: np.ndarray, codes: np.ndarray, sizes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that a smaller document has too, as row of ``codes`` and place in it.

    Rows hold contexts, filled up behind their sizes.
    """
    width = codes.shape[1]
    counts = sizes - window + 1
    which = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = which * width + place
    hashes = RollingHash(codes.ravel()).of(starts, starts + window)
    order = np.lexsort((doc[which], hashes))
    leader = np.maximum.accumulate(np.where(_first_of_runs(hashes[order]), np.arange(len(order)), 0))
    repeats = np.sort(order[doc[which][order] > doc[which][order][leader]])
    return which[repeats], place[repeats]


def new_windows(codes: np.ndarray, sizes: np.ndarray, window: int, which: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place and hash of all windows but those at ``which`` and ``place``."""
    width = codes.shape[1]
    starts = np.flatnonzero(np.arange(width) <= sizes[:, None] - window)
    starts = np.setdiff1d(starts, which * width + place)
    return starts // width, starts % width, RollingHash(codes.ravel()).of(starts, starts + window)


def united(spans: np.ndarray) -> list[tuple[int, int]]:
    """The union of half-open ranges (rows of start and end) as disjoint ranges in order."""
    if not len(spans):
        return []
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    new = np.concatenate([[True], spans[1:, 0] > ends[:-1]])
    return list(zip(spans[new, 0].tolist(), ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)].tolist(), strict=True))


def apply_to_repeats(
    docs: DataFrame, windows: Windows, finish: Callable[[list[str], list[list[tuple[int, int]]]], dict[str, pa.Array]],
    schema: str, matcher: Callable[..., tuple[np.ndarray, np.ndarray]] = equal_windows,
) -> DataFrame:
    """What ``finish`` makes of all texts and their spans that repeat a window of a smaller doc_id.

    ``docs`` has doc_id, a unique integer, and text; other columns are ignored.
    Spans are disjoint half-open ranges of codes, in order. ``finish`` gets a
    list of texts (null as empty) and of their spans, and returns the columns of ``schema``;
    doc_id comes before them.
    """
    # An odd number of groups, so that ids with a common step don't meet in a few.
    parts = int(1.5 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))) | 1
    width = 2 * windows.size - windows.gram
    size_kind = "<u1" if width < 256 else "<u4"
    crowd = CROWD

    def read(batch: pa.RecordBatch, wanted: np.ndarray | None = None) -> tuple[np.ndarray, list[str], list[np.ndarray], Anchors]:
        """Ids, texts, codes and anchors; with ``wanted``, other documents have neither codes nor anchors."""
        ids = np.array(batch.column("doc_id").to_pylist(), np.int64)
        texts = [t or "" for t in batch.column("text").to_pylist()]
        used = np.ones(len(ids), bool) if wanted is None else np.isin(ids, wanted)
        codes = [windows.codes(t) if u else np.zeros(0, windows.kind) for t, u in zip(texts, used, strict=True)]
        return ids, texts, codes, find_anchors(codes, windows)

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            ids, _, _, found = read(batch)
            keys = (found.anchor % _U(parts)).astype(np.int64)
            yield bundles(keys, {
                "anchor": (found.anchor >> _U(20)).astype("<u4"),
                "high": (found.context >> _U(32)).astype("<u4"), "low": (found.context >> _U(16)).astype("<u2"),
                "left": found.left, "right": found.right,
            }).append_column("doc", bundled_ids(keys, ids[found.owner]))

    def decide(table: pa.Table) -> pa.Table:
        doc, anchor = unbundled_ids(table, "doc"), unbundled(table, "anchor", "<u4")
        context = unbundled(table, "high", "<u4").astype(np.int64) << 16 | unbundled(table, "low", "<u2")
        kept, state = compare_contexts(doc, anchor, context, unbundled(table, "left", "<u4"), unbundled(table, "right", "<u4"), crowd)
        by_doc = np.argsort(doc[kept], kind="stable")
        kept, state = kept[by_doc], state[by_doc]
        keys = doc[kept] % parts
        told = bundles(keys, {"context": context[kept] << 2 | state})
        return pa.Table.from_batches([told.append_column("doc", bundled_ids(keys, doc[kept]))])

    def marked(ids: np.ndarray, found: Anchors, doc: np.ndarray, context: np.ndarray, *states: int) -> list[np.ndarray]:
        """For each state, which anchors' contexts are in it."""
        order = np.lexsort((context, doc))
        doc, context = doc[order], context[order]
        own = (found.context >> _U(16)).astype(np.int64) << 2
        low, high = np.searchsorted(doc, ids), np.searchsorted(doc, ids, "right")
        bounds = np.searchsorted(found.owner, np.arange(len(ids) + 1))
        marks = [np.zeros(len(own), bool) for _ in states]
        for i in np.flatnonzero(high > low):
            mine = slice(bounds[i], bounds[i + 1])
            for mark, state in zip(marks, states, strict=True):
                mark[mine] = np.isin(own[mine] | state, context[low[i] : high[i]])
        return marks

    def contexts(texts: pa.Table, told: pa.Table) -> pa.Table:
        doc, context, out = unbundled_ids(told, "doc"), unbundled(told, "context", "<i8"), []
        compared = np.unique(doc[context & 3 != _FULL])
        for batch in text_slices(texts.combine_chunks().to_batches()):
            ids, _, codes, found = read(batch, compared)
            partial, crowded = marked(ids, found, doc, context, _PARTIAL, _CROWDED)
            rows = np.flatnonzero(partial | crowded)
            group = found.anchor[rows] + np.where(crowded[rows], found.context[rows] >> _U(16), _U(0))
            first = np.cumsum([0] + [len(c) for c in codes[:-1]])
            every = np.concatenate([*codes, np.zeros(width, windows.kind)])
            laid = every[(first[found.owner[rows]] + found.start[rows])[:, None] + np.arange(width)]
            out.append(bundles((group % _U(parts)).astype(np.int64), {
                "doc": ids[found.owner[rows]], "start": found.start[rows].astype("<u4"),
                "size": (found.end - found.start)[rows].astype(size_kind), "crowded": crowded[rows], "codes": laid,
            }))
        return pa.Table.from_batches(out, out[0].schema) if out else bundles(doc[:0], dict.fromkeys(("doc", "start", "size", "crowded", "codes"), doc[:0])).schema.empty_table()

    def match(table: pa.Table) -> pa.Table:
        doc, start = unbundled(table, "doc", "<i8"), unbundled(table, "start", "<u4").astype(np.int64)
        codes, sizes = unbundled(table, "codes", windows.kind).reshape(-1, width), unbundled(table, "size", size_kind).astype(np.int64)
        which, place = matcher(doc, codes, sizes, windows.size)
        crowded = unbundled(table, "crowded", "?")
        rows = np.flatnonzero(crowded)
        told = crowded[which]
        row, at, window = new_windows(codes[rows], sizes[rows], windows.size, np.searchsorted(rows, which[told]), place[told])
        row = rows[row]
        # Neighbouring windows make one span.
        new = np.flatnonzero(np.concatenate([[True], (which[1:] != which[:-1]) | (place[1:] != place[:-1] + 1)])) if len(which) else which
        last = np.append(new[1:], len(which)) - 1 if len(which) else which
        owner = which[new]
        spans = bundles(doc[owner] % parts, {
            "doc": doc[owner], "start": start[owner] + place[new], "size": place[last] - place[new] + windows.size, "window": np.zeros(len(new), _U)})
        return pa.Table.from_batches([spans, bundles((window % _U(parts)).astype(np.int64), {
            "doc": doc[row], "start": start[row] + at, "size": np.full(len(row), windows.size), "window": window})])

    def meet(table: pa.Table) -> pa.Table:
        """Spans as they are (their window is 0), and windows of crowds that a smaller document has too."""
        doc, start, size = (unbundled(table, n, "<i8") for n in ("doc", "start", "size"))
        window = unbundled(table, "window", "<u8")
        order = np.lexsort((doc, window))
        leader = np.maximum.accumulate(np.where(_first_of_runs(window[order]), np.arange(len(order)), 0))
        kept = order[(window[order] == 0) | (doc[order] > doc[order][leader])]
        return pa.Table.from_batches([bundles(doc[kept] % parts, {"doc": doc[kept], "start": start[kept], "end": (start + size)[kept]})])

    def conclude(texts: pa.Table, told: pa.Table) -> pa.Table:
        doc, context = unbundled_ids(told, "doc"), unbundled(told, "context", "<i8")
        spans = np.stack([unbundled(told, n, "<i8") for n in ("owner", "start", "end")], 1)
        spans = spans[np.argsort(spans[:, 0], kind="stable")]
        repeated = np.unique(doc[context & 3 == _FULL])
        out = []
        for batch in text_slices(texts.combine_chunks().to_batches()):
            ids, own_texts, _, found = read(batch, repeated)
            full, = marked(ids, found, doc, context, _FULL)
            whole = np.stack([found.start, found.end], 1)[full]
            bounds = np.searchsorted(found.owner[full], np.arange(len(ids) + 1))
            low, high = np.searchsorted(spans[:, 0], ids), np.searchsorted(spans[:, 0], ids, "right")
            merged = [united(np.concatenate([whole[bounds[i] : bounds[i + 1]], spans[low[i] : high[i], 1:]])) for i in range(len(ids))]
            out.append(pa.record_batch({"doc_id": batch.column("doc_id")} | finish(own_texts, merged)))
        return pa.Table.from_batches(out, out[0].schema if out else None)

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.pmod(F.col("doc_id").cast("long"), F.lit(parts)).alias("key"), "doc_id", "text")
    sent = docs.select("doc_id", "text").mapInArrow(send, _schema("anchor", "high", "low", "left", "right", "doc"))
    told = sent.groupBy("key").applyInArrow(decide, _schema("context", "doc"))
    compared = texts.groupBy("key").cogroup(told.groupBy("key")).applyInArrow(contexts, _schema("doc", "start", "size", "crowded", "codes"))
    matched = compared.groupBy("key").applyInArrow(match, _schema("doc", "start", "size", "window"))
    spans = matched.groupBy("key").applyInArrow(meet, _schema("doc", "start", "end"))
    nothing = F.lit(None).cast("binary")
    every = told.select("key", "doc", "context", *(nothing.alias(n) for n in ("owner", "start", "end"))).union(
        spans.select("key", nothing.alias("doc"), nothing.alias("context"), F.col("doc").alias("owner"), "start", "end"))
    return texts.groupBy("key").cogroup(every.groupBy("key")).applyInArrow(conclude, f"doc_id {kind}, {schema}")
