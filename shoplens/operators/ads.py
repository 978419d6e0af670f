"""Ad-click operators over parsed log records: parse and quarantine, daily
counters, blacklist, totals by day/area/city/ad, top ads and their JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.adlog import MS_PER_DAY, encode_line, line_fields, parsed_columns, reject_reason, utc_day
from shoplens.functions.remark import top_ads_json
from shoplens.operators.joins import null_safe_join
from shoplens.operators.ranking import grouped_top, sized_broadcast

CLICK_COLUMNS = ["ts", "day", "area", "city", "user_id", "ads_id"]
POSITION_COLUMNS = ["log_partition", "log_offset"]


def ads_order() -> list:
    return [F.col("clicks").desc(), F.col("ads_id").asc()]


def tag_records(records: DataFrame) -> DataFrame:
    """Every record with its reject reason (null when it parses) and parsed
    fields; the line is split once for both."""
    split = records.select("*", line_fields("line").alias("_fields"))
    fields = F.col("_fields")
    return split.select(
        *records.columns, reject_reason("line", fields).alias("reason"),
        *parsed_columns("line", fields),
    )


def accepted(tagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).select(*keep, *CLICK_COLUMNS)


def rejected(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull()).select(*POSITION_COLUMNS, "line", "reason")


def parse_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records as typed clicks, with any requested record columns.

    Repeated records stay repeated; counting jobs count every delivery.
    """
    return accepted(tag_records(records), keep)


def reject_records(records: DataFrame) -> DataFrame:
    """Records whose line cannot be parsed, verbatim, with the reason."""
    return rejected(tag_records(records))


def encode_clicks(clicks: DataFrame) -> DataFrame:
    """The wire line of each parsed click; extra fields are not carried."""
    return clicks.select(*POSITION_COLUMNS, encode_line().alias("line"))


def user_ad_daily_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, user, ad); user and ad ids compared exactly as strings."""
    return clicks.groupBy("day", "user_id", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def blacklist_users(clicks: DataFrame, threshold: int = 100) -> DataFrame:
    """Users with some (day, ad) count at or above ``threshold``, once each."""
    return (
        user_ad_daily_clicks(clicks)
        .where(F.col("clicks") >= F.lit(threshold))
        .groupBy("user_id")
        .agg(F.min("day").alias("first_day"), F.max("clicks").alias("max_clicks"))
    )


def blacklist_filter(clicks: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Drop every click of a listed user (column user_id), all days and ads."""
    banned = sized_broadcast(blacklist.select("user_id").distinct())
    return clicks.join(banned, "user_id", "left_anti").select(*CLICK_COLUMNS)


def area_city_ad_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "area", "city", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def area_city_clicks_by_hour(clicks: DataFrame) -> DataFrame:
    """Clicks per day and UTC hour of the event, area, city and ad."""
    hour = F.floor(F.pmod("ts", F.lit(MS_PER_DAY)) / 3_600_000).cast("int").alias("hour")
    return clicks.groupBy("day", hour, "area", "city", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def area_ad_clicks_from_totals(totals: DataFrame) -> DataFrame:
    """Sum (day, area, city, ad) totals over the city."""
    return totals.groupBy("day", "area", "ads_id").agg(F.sum("clicks").alias("clicks"))


def area_ad_clicks(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "area", "ads_id").agg(F.count(F.lit(1)).alias("clicks"))


def top_ads(area_ads: DataFrame, k: int = 3) -> DataFrame:
    """Ads numbered within (day, area) by clicks, then ads id as strings; ranks 1..k."""
    return grouped_top(area_ads, ["day", "area"], ads_order(), k, rank_col="rank").select(
        "day", "area", "ads_id", "clicks", "rank"
    )


def top_ads_as_json(ranked: DataFrame) -> DataFrame:
    """One row per (day, area): the ranked ads as ``[{"ad":clicks},...]``.

    The list per group holds at most k items, sorted back into rank order.
    """
    grouped = ranked.groupBy("day", "area").agg(
        F.array_sort(
            F.collect_list(F.struct("rank", "ads_id", "clicks"))
        ).alias("ranked")
    )
    return grouped.select("day", "area", top_ads_json(F.col("ranked")).alias("top3"))


def updated_top_ads(old: DataFrame, changed: DataFrame, k: int = 3) -> DataFrame:
    """The new top ads of every (day, area) of ``changed``.

    ``old`` holds the top ads before and ``changed`` the new totals of all ads
    that got clicks, both as (day, area, ads_id, clicks). Totals only grow, so
    no other ad can have entered the list.
    """
    stay = null_safe_join(old, changed.select("day", "area").distinct(), ["day", "area"], "left_semi")
    stay = null_safe_join(stay, changed, ["day", "area", "ads_id"], "left_anti")
    return top_ads(stay.unionByName(changed), k)


def approx_ad_reach(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact clicks and estimated distinct users per (day, ad).

    HyperLogLog++ sketches merge map-side, so no shuffle carries user ids;
    a 1% relative standard deviation keeps estimates well inside 5%.
    """
    return clicks.groupBy("day", "ads_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("reach"),
    )


def is_late():
    """Whether a click reached the log on a later UTC day than its own."""
    return utc_day(F.unix_millis("ingest_ts")) > F.col("day")


def late_clicks(records: DataFrame) -> DataFrame:
    """Per event day: clicks, clicks that arrived on a later UTC day, and the
    largest ingest delay in milliseconds."""
    parsed = parse_records(records, keep=("ingest_ts",))
    # Null for a timestamp so far off that the difference is no bigint; such a click has no delay.
    delay = F.try_subtract(F.unix_millis("ingest_ts"), F.col("ts"))
    return parsed.groupBy("day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(is_late()).cast("bigint").alias("late_clicks"),
        F.max(delay).alias("max_delay_ms"),
    )


def redelivery(records: DataFrame) -> DataFrame:
    """Per log partition: rows, distinct offsets, offsets seen more than once
    and the most copies of one offset."""
    per_offset = records.groupBy("log_partition", "log_offset").agg(F.count(F.lit(1)).alias("copies"))
    return per_offset.groupBy("log_partition").agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        F.count_if(F.col("copies") > F.lit(1)).cast("bigint").alias("redelivered"),
        F.max("copies").alias("max_copies"),
    )
