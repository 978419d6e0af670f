"""Laws that hold whatever the data: partitioning changes nothing, counts
add up, approximate counts stay inside their error bound."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplens.operators import ads, categories as cat
from shoplens.plans import  category_reports
from shoplens.sources import tables as src


def multiset_equal(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_category_counts_add_up(spark, small_dir):
    acts = src.actions(spark, small_dir)
    events = cat.category_events(acts, keep=()).count()
    totals = cat.category_counts(acts).agg(
        F.sum(F.col("click_count") + F.col("order_count") + F.col("pay_count"))).first()[0]
    assert events == totals
    daily = category_reports.daily_category_counts(spark, small_dir).groupBy("category_id").agg(
        *[F.sum(c).alias(c) for c in cat.COUNT_COLUMNS])
    assert multiset_equal(daily, cat.category_counts(acts))


def test_parse_plus_rejects_is_everything(spark, odd_dir):
    records = src.ad_records(spark, odd_dir)
    accepted = ads.parse_records(records).count()
    rejected = ads.reject_records(records).count()
    assert accepted + rejected == records.count()


def test_typed_actions_split_every_row(spark, odd_dir):
    typed = category_reports.actions_typed(spark, odd_dir).count()
    quarantined = category_reports.actions_quarantine(spark, odd_dir).count()
    assert typed + quarantined == src.actions(spark, odd_dir).count()


def test_missing_column_is_an_error(spark):
    from shoplens import schemas

    df = spark.createDataFrame([(1, "x")], "city_id bigint, city_name string")
    with pytest.raises(src.SchemaMismatch):
        src.bind_schema(df, schemas.CITY_INFO)


def test_scale_conf_sizes_partitions():
    from shoplens.session import scale_conf

    conf = scale_conf(100 * 1024**4, 8000)
    assert int(conf["spark.sql.shuffle.partitions"]) == 102400
    assert int(scale_conf(10**6, 8)["spark.sql.shuffle.partitions"]) == 16


def test_command_line_report(spark, small_dir, tmp_path):
    from shoplens.__main__ import main

    out = str(tmp_path / "counts")
    assert main(["report", "category_counts", "--data", small_dir, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert multiset_equal(written, category_reports.category_counts(spark, small_dir))


def test_action_times_round_trip(spark, small_dir):
    """Formatting the parsed timestamp gives back the stored action_time, and
    the date string for rows whose session did not cross midnight."""
    from shoplens.operators.quality import action_time_strings, typed_actions

    rows = typed_actions(src.actions(spark, small_dir)).rows
    back = rows.select("action_time", *[c.alias("_" + n) for c, n in
                                        zip(action_time_strings(F.col("event_ts")), ["date", "time"])])
    assert back.where(F.col("action_time") != F.col("_time")).count() == 0
    same_day = rows.where(F.substring("action_time", 1, 10) == F.col("date"))
    formatted = same_day.select(F.col("date"), action_time_strings(F.col("event_ts"))[0].alias("d"))
    assert formatted.where(F.col("date") != F.col("d")).count() == 0
