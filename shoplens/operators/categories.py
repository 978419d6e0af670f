"""Category reports: classified actions, category events, counts, top
categories and their top sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import CLICK, ORDER, PAY, action_kind, event_categories, is_click
from shoplens.operators.cohort import Cohort, cohort_users, filter_date_range
from shoplens.operators.ranking import global_top, grouped_top, sized_broadcast
from shoplens.schemas import ACTION_COLUMNS

COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def category_order() -> list:
    """Clicks, orders, payments descending, then category id ascending."""
    return [
        F.col("click_count").desc(),
        F.col("order_count").desc(),
        F.col("pay_count").desc(),
        F.col("category_id").asc(),
    ]


def session_order() -> list:
    """Clicks descending, then session id ascending in binary string order."""
    return [F.col("click_count").desc(), F.col("session_id").asc()]


def classify(actions: DataFrame) -> DataFrame:
    """Every action row with its kind: click, order, pay or none."""
    return actions.select(*ACTION_COLUMNS, action_kind().alias("action"))


def category_events(actions: DataFrame, keep: tuple[str, ...] = ("date", "session_id")) -> DataFrame:
    """One (category, action) row per category an action touches.

    A click gives its click category; an order or payment gives one row per
    valid token of the list its kind selects, repeats kept. One ``explode``
    over the selected array, so rows never pass through Python.
    """
    kind = action_kind()
    return actions.select(
        *keep,
        F.explode(event_categories(kind)).alias("category_id"),
        kind.alias("action"),
    )


def count_kinds(events: DataFrame, keys: list[str], weight: str | None = None) -> DataFrame:
    """Pivot events into click, order and payment counts per key (0 when absent)."""
    def kind_count(kind):
        if weight is None:
            return F.count_if(F.col("action") == F.lit(kind))
        return F.sum(F.when(F.col("action") == F.lit(kind), F.col(weight)).otherwise(F.lit(0)))

    return events.groupBy(*keys).agg(
        kind_count(CLICK).cast("bigint").alias("click_count"),
        kind_count(ORDER).cast("bigint").alias("order_count"),
        kind_count(PAY).cast("bigint").alias("pay_count"),
    )


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Events per (category, action kind)."""
    return (
        category_events(actions, keep=())
        .groupBy("category_id", "action")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def category_counts(actions: DataFrame) -> DataFrame:
    """One row per category with click, order and payment counts."""
    return count_kinds(category_events(actions, keep=()), ["category_id"])


def daily_category_counts(actions: DataFrame) -> DataFrame:
    return count_kinds(category_events(actions, keep=("date",)), ["date", "category_id"])


def category_session_clicks(actions: DataFrame) -> DataFrame:
    """Clicks per (category, session) over all actions."""
    return (
        actions.where(is_click())
        .groupBy(F.col("click_category_id").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def cohort_category_counts(actions: DataFrame, users: DataFrame, cohort: Cohort) -> DataFrame:
    """Category counts over the cohort's actions.

    Events are first counted per (user, category), so the join to the user
    table carries one row per user and category instead of one per action:
    a scraper account with a tenth of all rows shrinks to a few dozen rows
    before the join, and the join cannot skew on it. A user listed n times in
    the user table still multiplies their counts by n.
    """
    acts = filter_date_range(actions, cohort.start_date, cohort.end_date)
    per_user = count_kinds(category_events(acts, keep=("user_id",)), ["user_id", "category_id"])
    joined = per_user.join(sized_broadcast(cohort_users(users, cohort)), "user_id")
    return joined.groupBy("category_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])


def top_categories(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` by clicks, orders, payments (descending), then category id."""
    return global_top(counts, category_order(), k).select("category_id", *COUNT_COLUMNS)


def category_top10(actions: DataFrame, users: DataFrame, cohort: Cohort, k: int = 10) -> DataFrame:
    return top_categories(cohort_category_counts(actions, users, cohort), k)


def top_category_clicks(actions: DataFrame, categories: DataFrame) -> DataFrame:
    """Click rows whose click category is in ``categories`` (column category_id)."""
    wanted = sized_broadcast(categories.select(F.col("category_id").alias("_cat")).distinct())
    return (
        actions.where(is_click())
        .join(wanted, F.col("click_category_id") == F.col("_cat"), "left_semi")
        .select(*ACTION_COLUMNS)
    )


def cohort_session_clicks(
    actions: DataFrame, users: DataFrame, cohort: Cohort, categories: DataFrame
) -> DataFrame:
    """Cohort clicks per (category, session) for the given categories.

    The semi join against the (at most k-row) category list runs before the
    user join, and clicks are summed per (user, category, session) first, so
    the join carries aggregated rows.
    """
    acts = filter_date_range(actions, cohort.start_date, cohort.end_date)
    clicks = top_category_clicks(acts, categories)
    per_user = clicks.groupBy(
        "user_id", F.col("click_category_id").alias("category_id"), "session_id"
    ).agg(F.count(F.lit(1)).alias("click_count"))
    joined = per_user.join(sized_broadcast(cohort_users(users, cohort)), "user_id")
    return joined.groupBy("category_id", "session_id").agg(
        F.sum("click_count").alias("click_count")
    )


def top_sessions(session_clicks: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the ``k`` sessions with most clicks, ties by session id."""
    return grouped_top(session_clicks, ["category_id"], session_order(), k).select(
        "category_id", "session_id", "click_count"
    )


def category_top10_sessions(
    actions: DataFrame, users: DataFrame, cohort: Cohort, k: int = 10, top: DataFrame | None = None
) -> DataFrame:
    if top is None:
        top = category_top10(actions, users, cohort)
    return top_sessions(cohort_session_clicks(actions, users, cohort, top), k)
