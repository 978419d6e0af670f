"""What visitors do within a session, and what leads to an order."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoplens.functions.actions import CLICK, ORDER, PAY, action_kind, id_list
from shoplens.operators.quality import typed_actions
from shoplens.operators.ranking import grouped_top

MS_PER_HOUR = 3_600_000


def session_facts(actions: DataFrame) -> DataFrame:
    """One row per session: its length, users, pages and what happened in it.

    Rows whose date or time doesn't parse are left out; repeated rows count again.
    """
    kind = F.col("kind")
    return (
        typed_actions(actions).rows.select("session_id", "user_id", "page_id", "event_ts", action_kind().alias("kind"))
        .groupBy("session_id")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.min("event_ts").alias("start_time"), F.max("event_ts").alias("end_time"),
            (F.unix_seconds(F.max("event_ts")) - F.unix_seconds(F.min("event_ts"))).alias("duration_s"),
            F.count_distinct("page_id").alias("pages"), F.count(F.lit(1)).alias("actions"),
            F.count_if(kind == CLICK).alias("clicks"), F.count_if(kind == ORDER).alias("orders"),
            F.count_if(kind == PAY).alias("payments"),
        )
    )


def page_transitions(actions: DataFrame) -> DataFrame:
    """How often each page leads to each next page of the session, or to its end (null).

    Views are distinct (session, time, page), in that order. A session is read
    hour by hour, so that one with very many views is spread over tasks; only
    the first and last page of each hour meet in a second step.
    """
    hour = F.substring("action_time", 1, 13).alias("hour")
    views = actions.where("page_id IS NOT NULL").select("session_id", hour, "action_time", "page_id").distinct()
    within = Window.partitionBy("session_id", "hour").orderBy("action_time", "page_id")
    steps = views.select(
        "session_id", "hour", F.col("page_id").alias("from_page"), F.lead("page_id").over(within).alias("to_page"),
        F.first("page_id").over(within).alias("first_page"),
    )
    hours = Window.partitionBy("session_id").orderBy("hour")
    between = steps.where("to_page IS NULL").select("from_page", F.lead("first_page").over(hours).alias("to_page"))
    jumps = (
        steps.where("to_page IS NOT NULL").select("from_page", "to_page").unionByName(between)
        .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("jumps"))
    )
    return jumps.withColumn("views", F.sum("jumps").over(Window.partitionBy("from_page"))).withColumn(
        "rate", F.col("jumps") / F.col("views")
    )


def product_funnel(actions: DataFrame) -> DataFrame:
    """Per clicked product, the users who clicked it, then ordered it, then paid for it.

    An order counts from the user's first click on the product on, a payment
    from the first such order on. Times are compared as strings.
    """
    key = ["user_id", "product_id"]

    def listed(column: str) -> DataFrame:
        found = actions.where(F.col(column).isNotNull()).select(
            "user_id", F.explode(id_list(column)).alias("product_id"), F.col("action_time").alias("at"))
        return found.where("product_id > 0")

    clicked = (
        actions.where("click_product_id > 0").groupBy("user_id", F.col("click_product_id").alias("product_id"))
        .agg(F.min("action_time").alias("clicked_at"))
    )
    ordered = (
        listed("order_product_ids").join(clicked, key).where("at >= clicked_at")
        .groupBy(*key).agg(F.min("at").alias("ordered_at"))
    )
    paid = (
        listed("pay_product_ids").join(ordered, key).where("at >= ordered_at")
        .groupBy(*key).agg(F.min("at").alias("paid_at"))
    )
    return (
        clicked.join(ordered, key, "left").join(paid, key, "left").groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("clicked_users"), F.count("ordered_at").alias("ordered_users"),
             F.count("paid_at").alias("paid_users"))
    )


def related_products(actions: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products clicked in most of the same sessions.

    Each session's pairs are counted once, in one direction, and mirrored
    after counting. The work grows with the square of the number of different
    products that a session clicked, not with its length.
    """
    clicked = actions.where("click_product_id > 0").select("session_id", F.col("click_product_id").alias("product_id")).distinct()
    pairs = (
        clicked.join(clicked.withColumnRenamed("product_id", "related_id"), "session_id").where("product_id < related_id")
        .groupBy("product_id", "related_id").agg(F.count(F.lit(1)).alias("sessions"))
    )
    both = pairs.select(F.explode(F.array(
        F.struct("product_id", "related_id", "sessions"),
        F.struct(F.col("related_id").alias("product_id"), F.col("product_id").alias("related_id"), "sessions"),
    )).alias("pair")).select("pair.*")
    return grouped_top(both, ["product_id"], [F.desc("sessions"), F.asc("related_id")], k, rank_col="rank")


@F.pandas_udf(StringType())
def merged_spelling(keywords: pd.Series) -> pd.Series:
    """Keywords in form NFKC and lower case, with single blanks between words."""
    return keywords.map(lambda k: " ".join(unicodedata.normalize("NFKC", k).lower().split()))


def search_keyword_report(actions: DataFrame) -> DataFrame:
    """Searches and sessions per keyword, and how many sessions clicked or ordered from its first search on.

    Spellings are merged after each session's searches are counted, so that
    every spelling is treated once per session.
    """
    searches = (
        actions.where("search_keyword IS NOT NULL").groupBy("session_id", "search_keyword")
        .agg(F.count(F.lit(1)).alias("searches"), F.min("action_time").alias("searched_at"))
        .select("session_id", merged_spelling("search_keyword").alias("keyword"), "searches", "searched_at")
        .where("keyword != ''").groupBy("session_id", "keyword")
        .agg(F.sum("searches").alias("searches"), F.min("searched_at").alias("searched_at"))
    )
    kind = action_kind()
    outcomes = actions.where(kind.isin(CLICK, ORDER)).groupBy("session_id").agg(
        F.max(F.when(kind == CLICK, F.col("action_time"))).alias("last_click"),
        F.max(F.when(kind == ORDER, F.col("action_time"))).alias("last_order"),
    )
    return searches.join(outcomes, "session_id", "left").groupBy("keyword").agg(
        F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("last_click") >= F.col("searched_at")).alias("clicked_sessions"),
        F.count_if(F.col("last_order") >= F.col("searched_at")).alias("ordered_sessions"),
    )


def ad_order_attribution(clicks: DataFrame, actions: DataFrame, window_hours: int = 24) -> DataFrame:
    """Clicks per ad, and the orders and buyers credited to it; a row without ad has the rest.

    An order is credited to its user's latest ad click of the last
    ``window_hours`` (at least 1); of clicks at one time, the smallest ad id
    wins. Time is cut into spans of that length and each click goes to its own
    span and the next one. A user's history is thus spread over tasks, and
    each order still meets every click that may have led to it.
    """
    window = window_hours * MS_PER_HOUR
    span = F.expr(f"at DIV {window}")
    # An order is timed by its action_time alone, so any valid date will do.
    typed = typed_actions(actions.where(action_kind() == ORDER).withColumn("date", F.lit("2000-01-01")))
    timed = typed.rows.select(
        F.col("user_id").cast("string"), F.unix_millis("event_ts").alias("at"),
        F.lit(None).cast("string").alias("ads_id"), F.lit(True).alias("is_order"),
    )
    events = timed.withColumn("span", span).unionByName(
        clicks.select("user_id", F.col("ts").alias("at"), "ads_id", F.lit(False).alias("is_order"))
        .withColumn("span", F.explode(F.array(span, span + 1)))
    )
    history = Window.partitionBy("user_id", "span").orderBy("at", "is_order", F.desc("ads_id"))
    latest = F.last(F.when(~F.col("is_order"), F.struct("at", "ads_id")), ignorenulls=True).over(
        history.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    credited = (
        events.withColumn("latest", latest).where("is_order")
        .select("user_id", F.when(F.col("at") - F.col("latest.at") <= window, F.col("latest.ads_id")).alias("ads_id"))
        .unionByName(typed.quarantine.select(F.col("user_id").cast("string"), F.lit(None).cast("string").alias("ads_id")))
        .groupBy("ads_id", "user_id").agg(F.count(F.lit(1)).alias("orders"))
        .groupBy("ads_id").agg(F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"))
    )
    no_ad = actions.sparkSession.range(1).select(F.lit(None).cast("string").alias("ads_id"), F.lit(0).cast("long").alias("clicks"))
    per_ad = clicks.groupBy("ads_id").agg(F.count(F.lit(1)).alias("clicks")).unionByName(no_ad)
    return per_ad.alias("a").join(credited.alias("o"), F.col("a.ads_id").eqNullSafe(F.col("o.ads_id")), "left").select(
        "a.ads_id", "clicks", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "buyers")])
