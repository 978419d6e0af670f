"""Small hand-made tables for the exact rules: classification, id lists,
cohort bounds, city remarks, top products, log lines, task conditions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.__main__ import parser
from shoplens.functions.remark import remark_from_counts
from shoplens.operators import ads, categories as cat
from shoplens.operators.conditions import parse_conditions


def actions_df(spark, rows):
    """Rows of (session_id, click_category_id, order_ids, pay_ids) plus
    defaults for the other action columns."""
    full = [
        ("2026-03-05", 1, s, 1, "2026-03-05 10:00:00", None, c, (5 if c not in (None, -1) else -1),
         o, o, p, p, 1)
        for s, c, o, p in rows
    ]
    return spark.createDataFrame(full, schemas.USER_VISIT_ACTION)


CATEGORY_ROWS = [
    ("s1", 1, None, None),       # plain click
    ("s1", 1, "2", "3"),         # a click hides the order and payment
    ("s2", 1, None, None),
    ("s2", 2, None, None),       # ties category 3 on clicks
    ("s_3", 3, None, None),      # underscore in a session id survives
    ("s_3", -1, "2,3,3", "1"),   # an order hides the payment; repeats count
    ("s_3", -1, "", "2,4"),      # an empty order list falls through to the payment
    ("s_3", -1, "4,", None),     # trailing empty token is dropped
    ("s_3", -1, None, None),     # a search is ignored
]


def test_classification_first_rule_wins(spark):
    acts = actions_df(spark, CATEGORY_ROWS + [("z", 0, None, None), ("z", None, "7", None)])
    kinds = [r["action"] for r in cat.classify(acts).collect()]
    assert kinds == ["click", "click", "click", "click", "click", "order", "pay", "order", "none",
                     "click", "order"]


def test_id_lists_tolerate_junk(spark):
    acts = actions_df(spark, [("s", -1, " 2, 3,x,,3 ", None), ("s", -1, None, "5, 5")])
    events = sorted(tuple(r) for r in cat.category_events(acts, keep=()).collect())
    assert events == [(2, "order"), (3, "order"), (3, "order"), (5, "pay"), (5, "pay")]


@pytest.mark.parametrize(
    "cities, remark",
    [
        ([("A", 1)], "A:100.0%"),
        ([("A", 2), ("B", 1)], "A:66.7%,B:33.3%"),
        ([("A", 1), ("B", 1), ("C", 1)], "A:33.3%,B:33.3%,其他:33.4%"),
        ([("A", 57), ("B", 23)], "A:71.3%,B:28.8%"),
        ([("A", 201), ("B", 199)], "A:50.2%,B:49.8%"),
        ([("C", 3334), ("A", 3333), ("B", 3333)], "A:33.3%,B:33.3%,其他:33.4%"),
    ],
)
def test_city_remark(spark, cities, remark):
    df = spark.createDataFrame([(cities,)], "cities array<struct<name:string,clicks:bigint>>")
    assert df.select(remark_from_counts(F.col("cities"))).first()[0] == remark


def test_log_lines(spark):
    records = spark.createDataFrame(
        [
            (0, 0, dt.datetime(2024, 1, 1), "1704067199999 north a 1 2"),
            (0, 1, dt.datetime(2024, 1, 1), "1704067200000 north a 1 2 extra"),
            (0, 2, dt.datetime(2024, 1, 1), "1704067200000 north a 1"),
            (0, 3, dt.datetime(2024, 1, 1), "oops north a 1 2"),
            (0, 4, dt.datetime(2024, 1, 1), ""),
            (0, 5, dt.datetime(2024, 1, 1), None),
            (0, 6, dt.datetime(2024, 1, 1), "1704067200000 north  a 1 2\r"),
        ],
        schemas.AD_LOG_RECORDS,
    )
    parsed = [tuple(r) for r in ads.parse_records(records).collect()]
    assert parsed == [
        (1704067199999, dt.date(2023, 12, 31), "north", "a", "1", "2"),
        (1704067200000, dt.date(2024, 1, 1), "north", "a", "1", "2"),
        (1704067200000, dt.date(2024, 1, 1), "north", "", "a", "1"),
    ]
    rejects = {r["log_offset"]: r["reason"] for r in ads.reject_records(records).collect()}
    assert rejects == {2: "short", 3: "bad_ts", 4: "short", 5: "null"}
    lines = [r["line"] for r in ads.encode_clicks(
        ads.parse_records(records, keep=ads.POSITION_COLUMNS)).collect()]
    assert lines[1] == "1704067200000 north a 1 2"


def test_task_conditions(spark):
    tasks = spark.createDataFrame(
        [
            ("a", None, '{"startDate":"2026-03-03","endDate":"2026-03-26","startAge":"20","endAge":"50"}'),
            ("b", None, '{"startDate":"2026-03-20","endDate":"2026-03-12"}'),
            ("c", None, '{"startDate":"2026/03/07","startAge":"abc"}'),
            ("d", None, None),
            ("e", None, "[1, 2]"),
            ("f", None, '{"startDate":" 2026-03-05 ","startAge":25,"endAge":""}'),
            ("g", None, '{"startDate":"2026-02-30"}'),
        ],
        schemas.TASK_CONDITIONS,
    )
    got = {r["task_id"]: r for r in parse_conditions(tasks).collect()}
    assert got["a"]["valid"] and got["a"]["start_age"] == 20
    assert got["b"]["error"] == "startDate after endDate" and got["b"]["end_date"] == dt.date(2026, 3, 12)
    assert got["c"]["error"] == "bad startDate" and got["c"]["start_date"] is None
    assert got["d"]["error"] == "task_param is null"
    assert got["e"]["error"] == "task_param is not a JSON object"
    assert got["f"]["valid"] and got["f"]["start_date"] == dt.date(2026, 3, 5) and got["f"]["end_age"] is None
    assert got["g"]["error"] == "bad startDate"


def test_typed_actions_quarantine(spark):
    from shoplens.operators.quality import typed_actions

    base = ("s", 1, "s", 1, None, None, 1, 1, None, None, None, None, 1)

    def row(date, time):
        r = list(base)
        r[0], r[4] = date, time
        return tuple(r)

    acts = spark.createDataFrame(
        [row("2026-03-05", "2026-03-05 10:00:00"), row("2026-02-30", "2026-03-01 10:00:00"),
         row("2026-03-05", "2026-03-05 25:00:00"), row("2026/03/05", "2026-03-05 10:00:00"),
         row("2026-03-05", "2026-03-05 10:00")],
        schemas.USER_VISIT_ACTION,
    )
    typed = typed_actions(acts)
    rows = typed.rows.collect()
    assert len(rows) == 1
    assert rows[0]["event_date"] == dt.date(2026, 3, 5)
    assert rows[0]["event_ts"].replace(tzinfo=None) == dt.datetime(2026, 3, 5, 10, 0, 0)
    reasons = sorted(r["reason"] for r in typed.quarantine.collect())
    assert reasons == ["bad action_time", "bad action_time", "bad date", "bad date"]


@pytest.mark.parametrize("command", [["offline-report", "--task-id", "t1"], ["area-report"]])
def test_database_reports_ask_for_a_database(command, capsys):
    with pytest.raises(SystemExit):
        parser().parse_args([*command, "--data", "/data"])
    assert "--jdbc-url" in capsys.readouterr().err
