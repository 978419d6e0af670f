"""Ad-log wire format: ``"ts area city user_id ads_id"``, single-space separated."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.actions import INTEGER_PATTERN

MS_PER_DAY = 86_400_000

REASON_NULL = "null"
REASON_SHORT = "short"
REASON_BAD_TS = "bad_ts"


def line_fields(line: str | Column = "line") -> Column:
    """Split on single spaces, keeping empty fields (a double space gives one)."""
    c = F.col(line) if isinstance(line, str) else line
    return F.split(c, " ", -1)


def parsed_ts(fields: Column) -> Column:
    """The first field as bigint when it is a base-10 integer in range, else null."""
    first = F.get(fields, 0)
    return F.when(first.rlike(INTEGER_PATTERN), first.try_cast("bigint"))


def utc_day(ts_ms: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of the
    session time zone. A seconds value lands in January 1970."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    days = F.floor(c / F.lit(MS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def reject_reason(line: str | Column = "line", fields: Column | None = None) -> Column:
    """Why a line cannot be parsed, or null when it parses."""
    c = F.col(line) if isinstance(line, str) else line
    fields = line_fields(c) if fields is None else fields
    return (
        F.when(c.isNull(), F.lit(REASON_NULL))
        .when(F.size(fields) < 5, F.lit(REASON_SHORT))
        .when(parsed_ts(fields).isNull(), F.lit(REASON_BAD_TS))
    )


def parsed_columns(line: str | Column = "line", fields: Column | None = None) -> list[Column]:
    """ts, day, area, city, user_id, ads_id of a line; fields verbatim, extras ignored."""
    fields = line_fields(line) if fields is None else fields
    ts = parsed_ts(fields)
    return [
        ts.alias("ts"),
        utc_day(ts).alias("day"),
        F.get(fields, 1).alias("area"),
        F.get(fields, 2).alias("city"),
        F.get(fields, 3).alias("user_id"),
        F.get(fields, 4).alias("ads_id"),
    ]


def encode_line(ts="ts", area="area", city="city", user_id="user_id", ads_id="ads_id") -> Column:
    """Inverse of the parse: the five fields joined by single spaces, ts in decimal."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (ts, area, city, user_id, ads_id)]
    return F.concat_ws(" ", cols[0].cast("string"), *cols[1:])


def ingest_batch(ingest_ts: str | Column = "ingest_ts", batch_seconds: int = 5) -> Column:
    """Ingest-time micro-batch number: floor(epoch ms of ingest_ts / batch length)."""
    c = F.col(ingest_ts) if isinstance(ingest_ts, str) else ingest_ts
    return F.floor(F.unix_millis(c) / F.lit(1000 * batch_seconds)).cast("bigint")
