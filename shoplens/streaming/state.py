"""Job state kept as ordinary Parquet tables, one partition per micro-batch.

Every write goes to ``epoch=<batch id>`` and replaces that partition only, so
re-running a batch after a failure rewrites its rows instead of adding them.
Reads name the partitions of earlier batches explicitly, so each batch sees
exactly the state its predecessors committed, and no read lists the whole
history.

``FoldedState`` adds periodic snapshots: every ``fold_every`` batches the
committed deltas are folded into one snapshot partition, so a read touches
one snapshot and at most ``fold_every`` deltas however long the stream runs.
State may also be split by a column, such as a slot for the event's day: a
batch then reads only the slots that its clicks fall in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sinks.tables import list_names, path_exists, touch

EPOCH = "epoch"


class EpochTable:
    """A Parquet table partitioned by batch id, optionally also by ``split_col``.

    Rows lie in the order of ``sort_by``, so that filters on it skip the rest.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, split_col: str | None = None, sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.split_col = split_col
        self.sort_by = sort_by
        self.full_schema = T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())])

    def partition_path(self, epoch: int) -> str:
        return f"{self.root}/{EPOCH}={epoch}"

    def write(self, epoch: int, df: DataFrame) -> None:
        """Replace batch ``epoch`` as a whole, whatever the session's
        partition-overwrite setting, so its success marker always appears."""
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        out = df.select(*cols)
        if self.split_col:
            # Few files per split value: later reads open them all. A value with
            # many rows, as in a replay, is spread over several tasks.
            out = out.hint("rebalance", self.split_col)
            if self.sort_by:
                out = out.sortWithinPartitions(self.split_col, *self.sort_by)
        writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if self.split_col:
            writer = writer.partitionBy(self.split_col)
        writer.parquet(self.partition_path(epoch))

    def has(self, epoch: int) -> bool:
        return path_exists(self.spark, self.partition_path(epoch) + "/_SUCCESS")

    def empty(self) -> DataFrame:
        """No rows, in a form that lets the optimizer leave out joins with them."""
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.full_schema.fields]
        return self.spark.range(1).where(F.lit(False)).select(*nulls)

    def read_epochs(self, epochs: Sequence[int]) -> DataFrame:
        """Rows of the given committed batches, with their ``epoch``."""
        paths = [self.partition_path(e) for e in epochs if self.has(e)]
        if not paths:
            return self.empty()
        return (self.spark.read.schema(self.full_schema).option("basePath", self.root)
                .parquet(*paths))

    def read(self, where: Column | None = None) -> DataFrame:
        """All committed rows with their ``epoch``; lists the whole table, so it
        is meant for final views, not for per-batch reads."""
        if not path_exists(self.spark, self.root):
            return self.empty()
        df = self.spark.read.schema(self.full_schema).option("basePath", self.root).parquet(self.root)
        return df if where is None else df.where(where)


def _only(df: DataFrame, col: str | None, values: Sequence | None) -> DataFrame:
    if col is None or values is None:
        return df
    present = [str(v) for v in values if v is not None]
    cond = F.col(col).cast("string").isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return df.where(cond)


class FoldedState:
    """Keyed state built from per-batch deltas.

    ``combine`` maps each value column to the aggregate that merges deltas
    (``sum`` for counters, ``min`` for first-seen batch numbers).

    Without ``split_col`` a fold writes the whole state as one snapshot.
    With it, snapshots are kept per split value (``day=<d>/epoch=<s>``) and a
    fold rewrites only the values touched since the previous fold, so its
    cost follows recent activity, not the whole history. A marker written
    after each complete fold tells readers which folds they may use.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str],
        combine: dict[str, str], fold_every: int = 25, split_col: str | None = None, sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.combine = combine
        self.fold_every = fold_every
        self.split_col = split_col
        self.sort_by = sort_by
        self.deltas = EpochTable(spark, f"{self.root}/deltas", schema, split_col, sort_by)
        self.snapshots = EpochTable(spark, f"{self.root}/snapshots", schema)

    @property
    def _cols(self) -> list[str]:
        return [*self.keys, *self.combine]

    def _merge(self, df: DataFrame) -> DataFrame:
        aggs = [getattr(F, fn)(c).alias(c) for c, fn in self.combine.items()]
        return df.groupBy(*self.keys).agg(*aggs)

    def _fold_marker(self, epoch: int) -> str:
        return f"{self.root}/folds/{epoch}"

    def _last_fold(self, epoch: int) -> int | None:
        """The newest complete fold taken before batch ``epoch``."""
        s = ((epoch - 1) // self.fold_every) * self.fold_every
        while s > 0:
            done = (self.snapshots.has(s) if self.split_col is None
                    else path_exists(self.spark, self._fold_marker(s)))
            if s < epoch and done:
                return s
            s -= self.fold_every
        return None

    # --- per-split snapshots ----------------------------------------------
    def _split_dir(self, value) -> str:
        name = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
        return f"{self.root}/split_snapshots/{self.split_col}={name}"

    def _split_snapshot(self, value, upto: int) -> str | None:
        """Path of the newest snapshot of one split value taken at or before ``upto``."""
        epochs = []
        for name in list_names(self.spark, self._split_dir(value)):
            if name.startswith(f"{EPOCH}="):
                e = int(name.split("=", 1)[1])
                if e <= upto:
                    epochs.append(e)
        return f"{self._split_dir(value)}/{EPOCH}={max(epochs)}" if epochs else None

    def _read_split_snapshots(self, values: Sequence, upto: int) -> DataFrame | None:
        paths = [p for p in (self._split_snapshot(v, upto) for v in values) if p]
        if not paths:
            return None
        full = T.StructType([*self.schema.fields, T.StructField(EPOCH, T.LongType())])
        return (self.spark.read.schema(full).option("basePath", f"{self.root}/split_snapshots")
                .parquet(*paths).select(*self._cols))

    def _split_values_since(self, start: int, end: int) -> list:
        """Split values touched by the deltas of batches start..end-1."""
        touched = self.deltas.read_epochs(range(start, end)).select(F.col(self.split_col).cast("string")).distinct()
        return [r[0] for r in touched.collect()]

    # --- reads and writes ---------------------------------------------------
    def as_of(self, epoch: int, only: Sequence | None = None) -> DataFrame:
        """State after every batch before ``epoch``; with ``only``, just the
        rows whose split column takes one of those values."""
        fold = self._last_fold(epoch)
        first_delta = 0 if fold is None else fold + 1
        parts = self.deltas.read_epochs(range(first_delta, epoch)).select(*self._cols)
        if fold is not None:
            if self.split_col is None:
                base = self.snapshots.read_epochs([fold]).select(*self._cols)
            else:
                values = only if only is not None else self._all_split_values()
                base = self._read_split_snapshots(values, fold)
            if base is not None:
                parts = base.unionByName(parts)
        return self._merge(_only(parts, self.split_col, only))

    def _all_split_values(self) -> list:
        names = list_names(self.spark, f"{self.root}/split_snapshots")
        values = []
        for name in names:
            if not name.startswith(f"{self.split_col}="):
                continue
            raw = name.split("=", 1)[1]
            values.append(None if raw == "__HIVE_DEFAULT_PARTITION__" else raw)
        return values

    def write(self, epoch: int, delta: DataFrame) -> None:
        self.deltas.write(epoch, delta)
        if epoch > 0 and epoch % self.fold_every == 0:
            self._fold(epoch)

    def _fold(self, epoch: int) -> None:
        if self.split_col is None:
            self.snapshots.write(epoch, self.as_of(epoch + 1))
            return
        previous = self._last_fold(epoch)
        start = 0 if previous is None else previous + 1
        values = self._split_values_since(start, epoch + 1)
        if values:
            state = self.as_of(epoch + 1, only=values).withColumn(EPOCH, F.lit(epoch).cast("bigint"))
            cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
            # A day's whole state can be large: spread it over tasks by key.
            (state.select(*cols, EPOCH).repartition(self.split_col, *self.keys)
             .sortWithinPartitions(self.split_col, EPOCH, *self.sort_by)
             .write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic")
             .partitionBy(self.split_col, EPOCH).parquet(f"{self.root}/split_snapshots"))
        touch(self.spark, self._fold_marker(epoch))

    def current(self) -> DataFrame:
        """The state after every committed batch, from the newest snapshots and later deltas."""
        names = [n for n in list_names(self.spark, self.deltas.root) if n.startswith(f"{EPOCH}=")]
        return self.as_of(1 + max((int(n.split("=", 1)[1]) for n in names), default=-1))
