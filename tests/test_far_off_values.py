"""Values at the edges of what the log and the clients may send, made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoplens.functions.actions import id_list
from shoplens.operators import ads
from shoplens.operators.conditions import parse_conditions
from shoplens.operators.quality import typed_actions
from shoplens.streaming import ads_stream

RECORDS = "log_partition int, log_offset long, ingest_ts timestamp, line string"
DAY = 1_772_539_200_000  # 2026-03-03 12:00 UTC
STAMPS = [DAY // 1000, DAY, DAY * 1000, 2**63 - 1, -(2**63)]


def records(spark, users=1):
    at = dt.datetime(2026, 3, 3, 12)
    rows = [(0, i * 10 + u, at, f"{ts} east town{i} {u} 7") for u in range(users) for i, ts in enumerate(STAMPS)]
    return spark.createDataFrame(rows, RECORDS)


def test_any_timestamp_passes_the_stream_and_is_counted(spark, tmp_path):
    state = ads_stream.AdsJobState(spark, str(tmp_path / "job"))
    config = ads_stream.AdsJobConfig(str(tmp_path / "job"), 100, "epoch")
    for epoch in (0, 1):
        ads_stream.process_batch(records(spark), epoch, state, config)
    text = F.col("day").cast("string").alias("day")
    totals = {(r["day"], r["city"]): r["clicks"] for r in state.area_city_clicks().select(text, "city", "clicks").collect()}
    counters = state.user_ad_counters().select(text, "clicks").collect()
    assert len(totals) == 5 and set(totals.values()) == {2}
    assert sum(r["clicks"] for r in counters) == 10


def test_late_clicks_survive_any_timestamp(spark):
    got = ads.late_clicks(records(spark)).select(F.col("day").cast("string"), "clicks", "max_delay_ms").collect()
    assert sum(r["clicks"] for r in got) == 5


def test_many_files_in_any_order_give_one_result(spark, tmp_path):
    table = tmp_path / "ad_log_records.parquet"
    for second in range(0, 350, 5):  # the newest records lie in the oldest files
        at = dt.datetime(2026, 3, 3, 12) + dt.timedelta(seconds=345 - second)
        rows = [(0, second * 10 + i, at, f"{DAY} east town 5 7") for i in range(10)]
        spark.createDataFrame(rows, RECORDS).coalesce(1).write.mode("append").parquet(str(table))
    got = ads_stream.area_city_clicks(spark, str(tmp_path)).collect()
    assert [r["clicks"] for r in got] == [100]


def test_values_are_trimmed_and_matched_whole(spark):
    row = spark.createDataFrame([("\t3,4\n, 5 ,6\t,7x,8 9",)], "ids string").select(id_list("ids")).first()
    assert row[0] == [3, 4, 5, 6]
    params = ["{'startAge': '1'}", '{"startAge": "1"} x', '{"startAge": "\\t20\\n"}']
    tasks = spark.createDataFrame([(str(i), p) for i, p in enumerate(params)], "task_id string, task_param string")
    got = {r["task_id"]: (r["valid"], r["start_age"]) for r in parse_conditions(tasks).collect()}
    assert got == {"0": (False, None), "1": (False, None), "2": (True, 20)}


# Task parameters made up for the test, with the start age of the usable ones.
PARAMS = {
    '{"startAge":"20"} {"x":1}': None, '{"startAge":"20"} x}': None, '{"startAge":"20"},{"x":1}': None,
    '{"startAge":"20"}] {"x":1}': None, '{"startAge":"20"}}': None, '{"startAge":"20","startAge":"21"}': 21,
    '{"startAge":"\\t20","endAge":"\\t","startDate":" \\n"}': 20, ' {"startAge":20}\n': 20, '{"startAge":"2x"}': None,
}


def test_second_sixty_is_no_time(spark, small_dir):
    actions = spark.read.parquet(f"{small_dir}/user_visit_action.parquet").limit(1)
    times = F.explode(F.array(*map(F.lit, ("2026-03-03 10:00:60", "2026-03-03 10:00:59\n", "2026-03-03 10:00:59"))))
    typed = typed_actions(actions.withColumn("action_time", times))
    assert (typed.rows.count(), typed.quarantine.count()) == (1, 2)
