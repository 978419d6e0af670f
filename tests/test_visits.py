"""Visit reports agree with plain SQL, and with rows worked out by hand."""

from __future__ import annotations

import pytest

from shoplens.operators import visits
from shoplens.plans import expected_sql as sql
from shoplens.plans import visit_reports
from shoplens.schemas import TABLES
from tests.compare import same

REPORTS = {
    "session_facts": (visit_reports.session_facts, sql.SESSION_FACTS),
    "page_transitions": (visit_reports.page_transitions, sql.PAGE_TRANSITIONS),
    "product_funnel": (visit_reports.product_funnel, sql.PRODUCT_FUNNEL),
    "related_products": (visit_reports.related_products, sql.RELATED_PRODUCTS),
    "ad_order_attribution": (visit_reports.ad_order_attribution, sql.AD_ORDER_ATTRIBUTION),
}


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("size", ["small", "odd"])
def test_agrees_with_sql(spark, request, name, size):
    job, statement = REPORTS[name]
    ok, message = same(job(spark, request.getfixturevalue(f"{size}_dir")), request.getfixturevalue(f"{size}_db"), statement)
    assert ok, message


def actions(spark, *rows):
    """Action rows from the columns that matter; the rest is null."""
    schema = TABLES["user_visit_action"]
    base = {"date": "2026-03-01", "user_id": 1, "session_id": "s"}
    return spark.createDataFrame([tuple({**base, **r}.get(f) for f in schema.names) for r in rows], schema)


def at(minute, hour=10):
    return f"2026-03-01 {hour}:{minute:02}:00"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_keywords_merge_spellings(spark):
    found = visits.search_keyword_report(actions(
        spark,
        {"action_time": at(1), "search_keyword": " Red\t SHOES "},
        {"action_time": at(3), "search_keyword": "ｒｅｄ shoes"},
        {"action_time": at(2), "click_category_id": 3},
        {"action_time": at(0), "order_category_ids": "3"},
        {"action_time": at(1), "search_keyword": "café", "session_id": "t"},
        {"action_time": at(1), "search_keyword": "cafe", "session_id": "t"},
        {"action_time": at(1), "order_category_ids": "3", "session_id": "t"},
        {"action_time": at(1), "search_keyword": " 　"},
    ))
    assert rows(found) == [("cafe", 1, 1, 0, 1), ("café", 1, 1, 0, 1), ("red shoes", 2, 1, 1, 0)]


def test_pages_lead_over_the_hour(spark):
    views = [(at(1), 1), (at(1), 1), (at(59), 2), (at(0, 11), 2), (at(5, 13), 1)]
    found = visits.page_transitions(actions(spark, *[{"action_time": t, "page_id": p} for t, p in views]))
    assert rows(found) == [(1, 2, 1, 2, 0.5), (1, None, 1, 2, 0.5), (2, 1, 1, 2, 0.5), (2, 2, 1, 2, 0.5)]


def test_orders_go_to_the_latest_ad(spark):
    noon = 1772366400000  # 2026-03-01 12:00:00
    day = 86_400_000
    clicks = spark.createDataFrame(
        [(noon - day, "1", "a"), (noon - day - 1, "2", "b"), (noon, "3", "d"), (noon, "3", "c"), (noon + 1, "1", "b"),
         (-(2**63), "1", "a"), (2**63 - 1, "1", "a")], "ts long, user_id string, ads_id string")
    orders = [{"user_id": u, "action_time": at(0, 12), "order_category_ids": "1"} for u in (1, 2, 3, 3)]
    orders.append({"user_id": 3, "action_time": "never", "order_category_ids": "1"})
    found = visits.ad_order_attribution(clicks, actions(spark, *orders))
    assert rows(found) == [("a", 3, 1, 1), ("b", 2, 0, 0), ("c", 1, 2, 1), ("d", 1, 0, 0), (None, 0, 2, 2)]
