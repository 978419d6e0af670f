"""Category reports of many tasks against a plain count per task."""

from __future__ import annotations

import itertools
import json
import re
from collections import Counter

import pytest

from shoplens import schemas
from shoplens.operators import tasks

DATES = ["2026-03-01", "2026-03-02", "2026-03-04", "2026-03-07", None]
USERS = [(1, 18), (2, 30), (3, 30), (4, 61), (5, None), (2, 44)]  # user 2 has two rows


@pytest.fixture(scope="module")
def tables(spark):
    log = [
        (date, 1 + n % 6, f"s{n % 7}" if n % 11 else None, 1, None, None, n % 5 if n % 3 else None, 1,
         None if n % 2 else "7,8", None, "2,x" if n % 4 else None, None, 1)
        for n, date in enumerate(itertools.islice(itertools.cycle(DATES), 300))
    ]
    starts = [None, "2026-02-01", "2026-03-02", "2026-03-03", "2026-03-07", "2026-05-01"]
    ages = [None, 0, 30, 31, 61, 99]
    bounds = [
        (a, b, c, d) for a, b in itertools.product(starts, starts) for c, d in itertools.product(ages, ages)
        if not (a and b and a > b) and not (c is not None and d is not None and c > d)
    ]
    conditions = [
        (f"t{n}", json.dumps({"startDate": a, "endDate": b, "startAge": c, "endAge": d})) for n, (a, b, c, d) in enumerate(bounds)
    ]
    people = spark.createDataFrame(USERS, "user_id long, age int")
    return (log, bounds, spark.createDataFrame(log, schemas.USER_VISIT_ACTION), people,
            spark.createDataFrame(conditions, "task_id string, task_param string"))


def inside(bounds, date, age):
    a, b, c, d = bounds
    return ((a is None or (date is not None and date >= a)) and (b is None or (date is not None and date <= b))
            and (c is None or (age is not None and age >= c)) and (d is None or (age is not None and age <= d)))


def events(row):
    """(category, kind) of an action: a click, or what was ordered, or what was paid for."""
    click, orders, pays = row[6], row[8], row[10]
    if click not in (None, -1):
        return [(click, 0)]
    kind, ids = (1, orders) if orders else (2, pays or "")
    return [(int(i), kind) for i in ids.split(",") if i.isdigit()]


def leading(log, bounds, k):
    counts = {}
    for row in log:
        for user, age in USERS:
            if user == row[1] and inside(bounds, row[0], age):
                for category, kind in events(row):
                    counts.setdefault(category, [0, 0, 0])[kind] += 1
    return sorted(((c, *n) for c, n in counts.items()), key=lambda r: (-r[1], -r[2], -r[3], r[0]))[:k]


def test_every_task_gets_its_own_top_categories(tables):
    log, bounds, actions, users, conditions = tables
    found = {tuple(r) for r in tasks.category_top10_all_tasks(actions, users, conditions, 4).collect()}
    assert found == {(f"t{n}", *row) for n, b in enumerate(bounds) for row in leading(log, b, 4)}


def test_every_task_gets_its_own_top_sessions(tables):
    log, bounds, actions, users, conditions = tables
    expected = set()
    for n, b in enumerate(bounds):
        clicks = Counter(
            (row[6], row[2]) for row in log for user, age in USERS
            if user == row[1] and inside(b, row[0], age) and row[6] not in (None, -1))
        for category, *_ in leading(log, b, 10):
            ranked = sorted((-c, s is not None, s or "") for (cat, s), c in clicks.items() if cat == category)[:3]
            expected |= {(f"t{n}", category, s if known else None, -c) for c, known, s in ranked}
    found = {tuple(r) for r in tasks.category_top10_sessions_all_tasks(actions, users, conditions, 3).collect()}
    assert found == expected


def test_clicks_are_not_gathered_by_their_few_categories(spark, tables, tmp_path):
    for n, table in enumerate(tables[2:]):
        table.write.parquet(f"{tmp_path}/{n}")
    actions, users, conditions = (spark.read.parquet(f"{tmp_path}/{n}") for n in range(3))
    report = tasks.category_top10_sessions_all_tasks(actions, users, conditions, 3)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(click_category_id#\d+L?, ", plan)


def test_no_tasks_and_no_actions(tables):
    _, _, actions, users, conditions = tables
    assert tasks.category_top10_all_tasks(actions, users, conditions.limit(0)).count() == 0
    assert tasks.category_top10_all_tasks(actions.limit(0), users, conditions).count() == 0
