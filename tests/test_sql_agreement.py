"""Each job agrees, as a multiset, with the plain SQL stating its result."""

from __future__ import annotations

import pytest

from shoplens.operators import ads
from shoplens.plans import expected_sql as sql
from shoplens.sources import tables as src
from shoplens.sinks.tables import replace_managed_table
from shoplens.streaming import ads_stream
from tests.compare import same

# The streaming job over the stored table, one run checked against every view.
STREAM_VIEWS = {
    "blacklist": (lambda st: st.blacklist(), sql.STREAM_BLACKLIST),
    "admitted": (lambda st: st.admitted_clicks(), sql.STREAM_ADMITTED_CLICKS),
    "counters": (lambda st: st.user_ad_counters(), sql.STREAM_USER_AD_COUNTERS),
    "totals": (lambda st: st.area_city_clicks(), sql.STREAM_AREA_CITY_CLICKS),
    "by_hour": (lambda st: ads.area_city_clicks_by_hour(st.admitted_clicks()), sql.STREAM_AREA_CITY_CLICKS_BY_HOUR),
    "top3": (lambda st: st.area_top3_ads(), sql.STREAM_AREA_TOP3_ADS),
    "kv_totals": (lambda st: ads_stream.stored(st, ads_stream.KV_TOTALS_KEY, "bigint"), sql.KV_AREA_CITY_CLICKS),
    "kv_top3": (lambda st: ads_stream.stored(st, ads_stream.KV_TOP3_PREFIX, "string"), sql.KV_AREA_TOP3_ADS),
    "kv_counters": (lambda st: ads_stream.stored(st, ads_stream.KV_COUNTER_PREFIX, "bigint"), sql.KV_USER_AD_CLICKS),
    "kv_blacklist": (lambda st: ads_stream.stored_members(st), sql.KV_BLACKLIST),
}


def test_a_failed_load_leaves_the_old_table(spark):
    spark.sql("CREATE DATABASE IF NOT EXISTS half_loaded")
    rows = spark.range(6).selectExpr("id", "id % 2 AS part")
    replace_managed_table(rows, "half_loaded.t", ["part"])
    broken = rows.selectExpr("IF(id = 5, raise_error('stop'), id) AS id", "part")
    with pytest.raises(Exception, match="stop"):
        replace_managed_table(broken, "half_loaded.t", ["part"])
    assert sorted(r["id"] for r in spark.table("half_loaded.t").collect()) == list(range(6))
    replace_managed_table(spark.table("half_loaded.t").filter("id > 3"), "half_loaded.t", ["part"])
    assert {tuple(r) for r in spark.table("half_loaded.t").filter("part = 1").collect()} == {(5, 1)}
    assert [t.name for t in spark.catalog.listTables("half_loaded")] == ["t"]


@pytest.fixture(scope="module")
def replayed_small(spark, small_dir):
    return ads_stream.replay_table(spark, small_dir)


@pytest.fixture(scope="module")
def replayed_medium(spark, medium_dir):
    return ads_stream.replay_table(spark, medium_dir)


@pytest.mark.parametrize("view", sorted(STREAM_VIEWS))
def test_stream_views_small(replayed_small, small_db, view):
    fn, query = STREAM_VIEWS[view]
    ok, msg = same(fn(replayed_small), small_db, query)
    assert ok, msg


@pytest.mark.parametrize("view", ["blacklist", "totals", "top3", "counters"])
def test_stream_views_medium(replayed_medium, medium_db, view):
    fn, query = STREAM_VIEWS[view]
    ok, msg = same(fn(replayed_medium), medium_db, query)
    assert ok, msg


def test_ingest_stream(spark, small_dir, small_db):
    ok, msg = same(ads_stream.ingest_records(spark, small_dir), small_db, sql.STREAM_ADS_INGEST)
    assert ok, msg


@pytest.fixture(scope="module")
def replayed_odd(spark, odd_dir):
    return ads_stream.replay_table(spark, odd_dir)


@pytest.mark.parametrize("view", ["blacklist", "admitted", "totals", "by_hour", "top3", "kv_totals"])
def test_stream_views_odd_rows(replayed_odd, odd_db, view):
    fn, query = STREAM_VIEWS[view]
    ok, msg = same(fn(replayed_odd), odd_db, query)
    assert ok, msg
