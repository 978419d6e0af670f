"""The stored ad log delivered bit by bit, as a live source would.

A small stream source hands out consecutive ranges of ingest time, one for each
micro-batch. Its offset is the end of the last range and lies in the query's
checkpoint, so a restart goes on from there. Spark reads the records of a range
from the stored table itself, with the range pushed down to the files.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

from shoplens.sources import tables as src


class IngestRanges(DataSource):
    """Ranges [start, stop) of microseconds since 1970, each at most ``step`` long, from ``first`` up to ``last``."""

    @classmethod
    def name(cls) -> str:
        return "ingest_ranges"

    def schema(self) -> str:
        return "start long, stop long"

    def simpleStreamReader(self, schema) -> RangeReader:
        return RangeReader(*(int(self.options[k]) for k in ("first", "last", "step")))


class RangeReader(SimpleDataSourceStreamReader):
    def __init__(self, first: int, last: int, step: int):
        self.first, self.last, self.step = first, last, step

    def initialOffset(self) -> dict:
        return {"at": self.first}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = {"at": max(start["at"], min(start["at"] + self.step, self.last))}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(start["at"], end["at"])] if start["at"] < end["at"] else [])


def ingest_ranges(spark: SparkSession, data_dir: str, hours: float, share: float = 1.0) -> DataFrame:
    """A stream of ranges over what the log holds now, or over the first ``share`` of its time."""
    low, high = src.ad_records(spark, data_dir).agg(F.unix_micros(F.min("ingest_ts")), F.unix_micros(F.max("ingest_ts"))).first()
    first, last = (0, 0) if low is None else (low, low + int((high - low) * share) + 1)
    spark.dataSource.register(IngestRanges)
    return (
        spark.readStream.format("ingest_ranges").option("first", str(first)).option("last", str(last))
        .option("step", str(int(hours * 3_600_000_000))).load()
    )


def records_in(ranges: DataFrame, data_dir: str) -> DataFrame:
    """The log's records in the one range of a micro-batch."""
    start, stop = ranges.agg(F.min("start"), F.max("stop")).first()
    at = F.col("ingest_ts")
    return src.ad_records(ranges.sparkSession, data_dir).filter(
        (at >= F.timestamp_micros(F.lit(start))) & (at < F.timestamp_micros(F.lit(stop))))
