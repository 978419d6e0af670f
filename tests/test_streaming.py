"""The streaming ad job on a small hand-made click log: bans across batches,
late clicks, restarts, re-run batches, and agreement with the batch rule."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoplens import schemas
from shoplens.operators import ads
from shoplens.plans import expected_sql as sql
from shoplens.session import local_path, new_work_dir
from shoplens.sources.streams import record_folder_stream
from shoplens.streaming import ads_stream
from tests.compare import same

D1 = 1_772_323_200_000  # 2026-03-01 00:00:00 UTC in ms
D2 = D1 + 86_400_000
DAY_SLOTS = [D1 // 86_400_000 % 400, D2 // 86_400_000 % 400]

# One list per batch of (day start, user, ad, clicks); threshold 3, one area and city.
BATCHES = [
    [(D1, "u1", "1", 2), (D1, "u2", "1", 2), (D1, "u2", "2", 2)],
    [(D1, "u1", "1", 2)],
    [(D2, "u1", "2", 1), (D2, "u2", "1", 1)],
    [(D1, "u2", "1", 1)],  # arrives late, on its old day
]
INGEST0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def batch_rows(i: int, offset: int):
    rows = []
    ingest = INGEST0 + dt.timedelta(seconds=5 * i)
    for day, user, ad, n in BATCHES[i]:
        for _ in range(n):
            rows.append((0, offset, ingest, f"{day + 3600_000} north a {user} {ad}"))
            offset += 1
    return rows


def all_rows():
    rows, offset = [], 0
    for i in range(len(BATCHES)):
        part = batch_rows(i, offset)
        rows += part
        offset += len(part)
    return rows


def write_batch_file(folder: str, i: int, rows) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "log_partition": pa.array([r[0] for r in rows], pa.int32()),
            "log_offset": pa.array([r[1] for r in rows], pa.int64()),
            "ingest_ts": pa.array([r[2] for r in rows], pa.timestamp("us", tz="UTC")),
            "line": pa.array([r[3] for r in rows], pa.string()),
        }
    )
    path = os.path.join(folder, f"batch-{i:03d}.parquet")
    pq.write_table(table, path)
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def final_top3(state):
    return {str(r["day"]): r["top3"] for r in state.area_top3_ads().collect()}


EXPECTED_TOP3 = {"2026-03-01": '[{"1":7},{"2":2}]', "2026-03-02": '[{"1":1}]'}


@pytest.fixture()
def work(spark):
    return new_work_dir(spark, "stream-test")


def test_four_micro_batches(spark, work):
    folder = local_path(f"{work}/in")
    offset = 0
    for i in range(len(BATCHES)):
        rows = batch_rows(i, offset)
        offset += len(rows)
        write_batch_file(folder, i, rows)
    config = ads_stream.AdsJobConfig(f"{work}/job", threshold=3, batch_mode="epoch")
    state = ads_stream.run_available(spark, record_folder_stream(spark, folder, 1), config)
    assert final_top3(state) == EXPECTED_TOP3
    assert {r["user_id"]: r["ban_batch"] for r in state.blacklist().collect()} == {"u1": 1, "u2": 3}
    assert state.admitted_clicks().count() == 6 + 2 + 1 + 1


def test_one_micro_batch_by_ingest_time(spark, work):
    folder = local_path(f"{work}/in")
    write_batch_file(folder, 0, all_rows())
    config = ads_stream.AdsJobConfig(f"{work}/job", threshold=3, batch_mode="ingest")
    state = ads_stream.run_available(spark, record_folder_stream(spark, folder), config)
    assert final_top3(state) == EXPECTED_TOP3
    bans = {r["user_id"]: r["ban_batch"] for r in state.blacklist().collect()}
    first = int(INGEST0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) // 5000
    assert bans == {"u1": first + 1, "u2": first + 3}


def test_restart_and_rerun_change_nothing(spark, work):
    folder = local_path(f"{work}/in")
    config = ads_stream.AdsJobConfig(f"{work}/job", threshold=3, batch_mode="epoch")
    offset = 0
    state = None
    for i in range(len(BATCHES)):
        rows = batch_rows(i, offset)
        offset += len(rows)
        write_batch_file(folder, i, rows)
        state = ads_stream.run_available(spark, record_folder_stream(spark, folder, 1), config)
    # Withdraw the last commit: the restarted query runs batch 3 again.
    commits = os.path.join(local_path(state.checkpoint), "commits")
    os.remove(os.path.join(commits, "3"))
    crc = os.path.join(commits, ".3.crc")
    if os.path.exists(crc):
        os.remove(crc)
    state = ads_stream.run_available(spark, record_folder_stream(spark, folder, 1), config)
    assert final_top3(state) == EXPECTED_TOP3
    counters = {(r["user_id"], r["ads_id"], str(r["day"])): r["clicks"]
                for r in state.user_ad_counters().collect()}
    assert counters[("u1", "1", "2026-03-01")] == 4
    assert counters[("u2", "1", "2026-03-01")] == 3


def test_state_folding_keeps_totals(spark, work):
    """With snapshots every two batches, reads mix snapshots and deltas."""
    folder = local_path(f"{work}/in")
    offset = 0
    for i in range(len(BATCHES)):
        rows = batch_rows(i, offset)
        offset += len(rows)
        write_batch_file(folder, i, rows)
    config = ads_stream.AdsJobConfig(f"{work}/job", threshold=3, batch_mode="epoch", fold_every=2)
    state = ads_stream.run_available(spark, record_folder_stream(spark, folder, 1), config)
    assert final_top3(state) == EXPECTED_TOP3
    from shoplens.sinks.tables import list_names

    assert list_names(spark, f"{state.totals.root}/folds") == ["2"]
    # Only the days touched in batches 1-2 were folded at batch 2.
    days = sorted(list_names(spark, f"{state.totals.root}/split_snapshots"))
    assert days == [f"slot={slot}" for slot in DAY_SLOTS]
    snap = spark.read.parquet(f"{state.totals.root}/split_snapshots")
    assert {r["epoch"] for r in snap.select("epoch").distinct().collect()} == {2}
    bans = list_names(spark, f"{state.bans.root}/snapshots")
    assert "epoch=2" in bans


def test_folds_keep_untouched_days(spark, work):
    """A day folded once and not touched again is read from its old snapshot."""
    folder = local_path(f"{work}/in")
    offset = 0
    plan = [0, 1, 2, 3, 2, 2, 2]  # later batches touch only the second day
    for i, b in enumerate(plan):
        rows = [(0, offset + j, r[2], r[3]) for j, r in enumerate(batch_rows(b, 0))]
        offset += len(rows)
        write_batch_file(folder, i, rows)
    config = ads_stream.AdsJobConfig(f"{work}/job", threshold=100, batch_mode="epoch", fold_every=2)
    state = ads_stream.run_available(spark, record_folder_stream(spark, folder, 1), config)
    got = {(str(r["day"]), r["ads_id"]): r["clicks"] for r in
           ads.area_ad_clicks_from_totals(state.area_city_clicks()).collect()}
    # Day 1: batches 0, 1, 3 -> ad 1: 2+2+2+1, ad 2: 2. Day 2: four copies of batch 2.
    assert got == {("2026-03-01", "1"): 7, ("2026-03-01", "2"): 2,
                   ("2026-03-02", "1"): 4, ("2026-03-02", "2"): 4}
    totals = state.totals.as_of(7, only=DAY_SLOTS)
    assert totals.agg(F.sum("clicks")).first()[0] == 7 + 2 + 4 + 4


def contents(state):
    return {(r["kv_key"], r["kv_field"]): r["value"] for r in state.store_contents().collect()}


def test_store_is_current_after_every_batch_and_a_repeated_one(spark, work):
    config = ads_stream.AdsJobConfig(f"{work}/job", threshold=3, batch_mode="epoch", fold_every=2)
    state = ads_stream.AdsJobState(spark, config.work_dir, 2)
    tops = ['[{"1":4},{"2":2}]', '[{"1":6},{"2":2}]', '[{"1":6},{"2":2}]', '[{"1":7},{"2":2}]']
    for i, top in enumerate(tops):
        records = spark.createDataFrame(batch_rows(i, 0), schemas.AD_LOG_RECORDS)
        seen = []
        for _ in range(2):  # as after a restart that repeats the batch
            ads_stream.process_batch(records, i, state, config)
            state = ads_stream.AdsJobState(spark, config.work_dir, 2)
            seen.append(contents(state))
        assert seen[0] == seen[1]
        assert seen[0]["area_top3_ads:2026-03-01", "north"] == top
    assert seen[0] == {
        ("date:area:city:ads", "2026-03-01:north:a:1"): "7", ("date:area:city:ads", "2026-03-01:north:a:2"): "2",
        ("date:area:city:ads", "2026-03-02:north:a:1"): "1",
        ("user_ads_click:2026-03-01", "u1_1"): "4", ("user_ads_click:2026-03-01", "u2_1"): "3",
        ("user_ads_click:2026-03-01", "u2_2"): "2", ("user_ads_click:2026-03-02", "u2_1"): "1",
        ("area_top3_ads:2026-03-01", "north"): '[{"1":7},{"2":2}]', ("area_top3_ads:2026-03-02", "north"): '[{"1":1}]',
        ("blacklist", "u1"): None, ("blacklist", "u2"): None,
    }


def test_fields_that_print_alike_share_one_entry(spark, work):
    lines = ["n:a b u 1", "n a:b u 1", "n a:b u 1", "n a u_1 2", "n a u 1_2"]
    rows = [(0, i, INGEST0, f"{D1} {line}") for i, line in enumerate(lines)]
    config = ads_stream.AdsJobConfig(f"{work}/job")
    state = ads_stream.AdsJobState(spark, config.work_dir)
    ads_stream.process_batch(spark.createDataFrame(rows, schemas.AD_LOG_RECORDS), 0, state, config)
    got = contents(state)
    assert got["date:area:city:ads", "2026-03-01:n:a:b:1"] == "2"
    assert got["user_ads_click:2026-03-01", "u_1_2"] == "2"


def test_a_click_of_a_finished_batch_is_an_error(spark, work):
    config = ads_stream.AdsJobConfig(f"{work}/job", threshold=3)
    state = ads_stream.AdsJobState(spark, config.work_dir)
    frames = [spark.createDataFrame(batch_rows(i, 0), schemas.AD_LOG_RECORDS) for i in (1, 0)]
    ads_stream.process_batch(frames[0], 0, state, config)
    with pytest.raises(ads_stream.RecordsOutOfOrder):
        ads_stream.process_batch(frames[1], 1, state, config)


def write_log(spark, folder, rows):
    spark.createDataFrame(rows, schemas.AD_LOG_RECORDS).write.parquet(f"{folder}/ad_log_records.parquet")


def test_a_live_source_drops_clicks_after_a_ban_and_resumes(spark, work):
    rows = [(0, 100 * i + n, r[2] + dt.timedelta(days=i), r[3]) for i in range(4) for n, r in enumerate(batch_rows(i, 0))]
    rows.append((0, 999, INGEST0 + dt.timedelta(days=3, hours=1), f"{D2} north a u1 1"))
    write_log(spark, work, rows)
    got = {r["user_id"]: (r["banned"], r["clicks"]) for r in
           ads_stream.live_blacklist(spark, work).collect()}
    assert got == {"u1": (False, 6), "u2": (False, 6)}
    config = ads_stream.AdsJobConfig(f"{work}/job", threshold=3, batch_mode="epoch")
    for share in (0.4, 1.0):
        state = ads_stream.run_log(spark, work, config, 23.9, share)
    assert {r["user_id"]: r["ban_batch"] for r in state.blacklist().collect()} == {"u1": 1, "u2": 3}
    assert final_top3(state) == EXPECTED_TOP3


def test_restarts_lose_and_repeat_nothing(spark, small_dir, small_db):
    ok, msg = same(ads_stream.restarted_totals(spark, small_dir), small_db, sql.STREAM_AREA_CITY_CLICKS)
    assert ok, msg
