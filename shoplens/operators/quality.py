"""Data-quality views of the action log: typed binding with quarantine,
orphaned dimension keys, and per-area activity measures."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.categories import category_events, count_kinds
from shoplens.operators.ranking import sized_broadcast
from shoplens.schemas import ACTION_COLUMNS

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


@dataclass
class TypedActions:
    rows: DataFrame        # passing rows: 13 columns plus event_date, event_ts
    quarantine: DataFrame  # failing rows: 13 columns plus reason


def typed_actions(actions: DataFrame) -> TypedActions:
    """Parse ``date`` (yyyy-MM-dd) and ``action_time`` (yyyy-MM-dd HH:mm:ss, UTC).

    Rows where either does not parse as a real calendar date or time go to
    the quarantine with a reason; every input row lands on exactly one side.
    Timestamps are built from the parsed fields with ``make_timestamp`` in
    UTC, so the session time zone does not shift them.
    """
    event_date = F.when(
        F.col("date").rlike(DATE_PATTERN), F.try_to_date(F.col("date"), "yyyy-MM-dd")
    )
    t = F.col("action_time")
    parts_ok = t.rlike(TIME_PATTERN)
    event_ts = F.when(
        parts_ok,
        F.try_make_timestamp(
            F.substring(t, 1, 4).cast("int"), F.substring(t, 6, 2).cast("int"),
            F.substring(t, 9, 2).cast("int"), F.substring(t, 12, 2).cast("int"),
            F.substring(t, 15, 2).cast("int"), F.substring(t, 18, 2).cast("decimal(16,6)"),
            F.lit("UTC"),
        ),
    )
    staged = actions.select(
        *ACTION_COLUMNS, event_date.alias("event_date"), event_ts.alias("event_ts")
    )
    reason = (
        F.when(F.col("event_date").isNull(), F.lit("bad date"))
        .when(F.col("event_ts").isNull(), F.lit("bad action_time"))
    )
    rows = staged.where(F.col("event_date").isNotNull() & F.col("event_ts").isNotNull())
    quarantine = staged.select(*ACTION_COLUMNS, reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
    return TypedActions(rows, quarantine)


def action_time_strings(event_ts: Column) -> list[Column]:
    """The stored ``date`` and ``action_time`` strings of an instant, in UTC
    whatever the session time zone: the inverse of ``typed_actions``."""
    utc = F.to_utc_timestamp(event_ts, F.current_timezone())
    return [
        F.date_format(utc, "yyyy-MM-dd").alias("date"),
        F.date_format(utc, "yyyy-MM-dd HH:mm:ss").alias("action_time"),
    ]


def dimension_orphans(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Rows and distinct ids of actions whose user, clicked product or city
    has no dimension row; one row per check, zeros when clean."""

    def check(name: str, keys: DataFrame, dim: DataFrame, dim_key: str) -> DataFrame:
        # Count rows per key first: the join then carries one row per distinct
        # key, however many actions a hot key has.
        per_key = keys.groupBy("_key").agg(F.count(F.lit(1)).alias("n"))
        ids = sized_broadcast(dim.select(F.col(dim_key).alias("_id")).distinct())
        per_id = per_key.join(ids, F.col("_key") == F.col("_id"), "left_anti")
        return per_id.agg(
            F.lit(name).alias("check"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_ids"),
        )

    user_keys = actions.select(F.col("user_id").alias("_key"))
    product_keys = actions.where(F.col("click_product_id") > 0).select(
        F.col("click_product_id").alias("_key")
    )
    city_keys = actions.where(F.col("city_id").isNotNull()).select(F.col("city_id").alias("_key"))
    return (
        check("user", user_keys, users, "user_id")
        .unionByName(check("product", product_keys, products, "product_id"))
        .unionByName(check("city", city_keys, cities, "city_id"))
    )


def area_category_counts(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Click, order and payment counts per (area, category) for actions in known cities."""
    located = actions.join(sized_broadcast(cities.select("city_id", "area")), "city_id")
    events = category_events(located, keep=("area",))
    return count_kinds(events, ["area", "category_id"])


def approx_area_daily_users(actions: DataFrame, cities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact actions and estimated distinct users per (date, area)."""
    located = actions.select("date", "user_id", "city_id").join(
        sized_broadcast(cities.select("city_id", "area")), "city_id"
    )
    return located.groupBy("date", "area").agg(
        F.count(F.lit(1)).alias("actions"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
    )
