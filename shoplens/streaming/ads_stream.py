"""The streaming ad-click job.

One ``foreachBatch`` carries the whole pipeline, because the blacklist feeds
back into its own input: the clicks admitted in a batch depend on the bans of
earlier batches, and the bans depend on admitted clicks. For batch ``e``:

1. quarantine unparsable records;
2. read the bans and counters committed by batches before ``e`` and apply
   the blacklist rule (``shoplens.operators.blacklist.advance``) to this
   batch's clicks, split into logical batches by ingest time (or one logical
   batch per micro-batch for a live source);
3. write this batch's admitted clicks, counter deltas, new bans and total
   deltas, each into partition ``epoch=e``;
4. publish to the key-value store what this batch changed: absolute totals
   and counters, new bans, and the top ads of every (day, area) it touched.

Source progress lives in the query's checkpoint and every write replaces
its batch's partition, so a restart resumes where it stopped and a re-run
batch rewrites rather than adds. Totals never expire and carry no watermark:
a late click adds to its own day, however late it arrives.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.adlog import ingest_batch
from shoplens.operators import ads
from shoplens.operators import blacklist as bl
from shoplens.operators.joins import null_safe_join
from shoplens.session import new_work_dir
from shoplens.sinks.tables import read_text, write_text
from shoplens.sources import replay, streams
from shoplens.streaming.state import EpochTable, FoldedState

_S, _L, _D, _I = T.StringType(), T.LongType(), T.DateType(), T.IntegerType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


ADMITTED_SCHEMA = _schema(("log_partition", _I), ("log_offset", _L), ("batch", _L), ("ts", _L),
                          ("day", _D), ("area", _S), ("city", _S), ("user_id", _S), ("ads_id", _S))
REJECT_SCHEMA = _schema(("log_partition", _I), ("log_offset", _L), ("line", _S), ("reason", _S))
COUNTER_SCHEMA = _schema(("slot", _I), ("day", _D), ("user_id", _S), ("ads_id", _S), ("clicks", _L))
BAN_SCHEMA = _schema(("user_id", _S), ("ban_batch", _L))
TOTAL_SCHEMA = _schema(("slot", _I), ("day", _D), ("area", _S), ("city", _S), ("ads_id", _S), ("clicks", _L))
# ``source`` tells entries apart whose fields print alike. The newest version of an entry counts.
STORE_SCHEMA = _schema(("slot", _I), ("day", _D), ("kv_key", _S), ("kv_field", _S), ("source", T.ArrayType(_S)),
                       ("entry", _schema(("version", _L), ("amount", _L), ("text", _S))))

TOTAL_KEYS = ["day", "area", "city", "ads_id"]
COUNTER_KEYS = ["day", "user_id", "ads_id"]

# Literal key names of the key-value store.
KV_TOTALS_KEY = "date:area:city:ads"
KV_TOP3_PREFIX = "area_top3_ads:"
KV_COUNTER_PREFIX = "user_ads_click:"
KV_BLACKLIST_KEY = "blacklist"

# What a job may write besides the state it needs itself (counters and bans).
OUTPUTS = ("admitted", "rejects", "totals", "store")


class RecordsOutOfOrder(ValueError):
    """A record belongs to a batch by ingest time that is already finished."""


@dataclass
class AdsJobConfig:
    work_dir: str
    threshold: int = bl.DEFAULT_THRESHOLD
    # "ingest": logical batches of batch_seconds by ingest time, which makes
    # results independent of how records are grouped into micro-batches;
    # "epoch": each micro-batch is one logical batch (a live source).
    batch_mode: str = "ingest"
    batch_seconds: int = 5
    # Batches between folds. Below 32 delta folders per read, Spark lists
    # them on the driver instead of starting a listing job.
    fold_every: int = 25
    # Some of OUTPUTS; the store needs the totals.
    outputs: tuple[str, ...] = OUTPUTS


def day_slot() -> Column:
    """One of 400 slots for the event's day. State is split by it: neighbouring
    days never share a slot, and far-off timestamps can't make more of them."""
    return F.coalesce(F.pmod(F.unix_date("day"), F.lit(400)), F.lit(-1)).cast("int").alias("slot")


class AdsJobState:
    """The job's tables under one work folder."""

    def __init__(self, spark: SparkSession, work_dir: str, fold_every: int = 25):
        w = work_dir.rstrip("/")
        self.spark = spark
        self.checkpoint = f"{w}/checkpoint"
        self.progress = f"{w}/progress"
        self.admitted = EpochTable(spark, f"{w}/admitted", ADMITTED_SCHEMA)
        self.rejects = EpochTable(spark, f"{w}/rejects", REJECT_SCHEMA)
        # A batch reads only the slots of the days its clicks fall on. Bans are one small set of users.
        self.counters = FoldedState(spark, f"{w}/counters", COUNTER_SCHEMA, ["slot", *COUNTER_KEYS],
                                    {"clicks": "sum"}, fold_every, split_col="slot")
        self.bans = FoldedState(spark, f"{w}/bans", BAN_SCHEMA, ["user_id"],
                                {"ban_batch": "min"}, fold_every)
        self.totals = FoldedState(spark, f"{w}/totals", TOTAL_SCHEMA, ["slot", *TOTAL_KEYS],
                                  {"clicks": "sum"}, fold_every, split_col="slot")
        self.store = FoldedState(spark, f"{w}/store", STORE_SCHEMA, ["slot", "day", "kv_key", "kv_field", "source"],
                                 {"entry": "max"}, fold_every, split_col="slot", sort_by=["kv_key"])

    def newest_batch(self, epoch: int) -> int | None:
        """The newest logical batch in the micro-batches before ``epoch``."""
        found = read_text(self.spark, f"{self.progress}/{epoch - 1}")
        return json.loads(found)["newest"] if found else None

    def finished_batches(self) -> DataFrame:
        """(epoch, newest, late_clicks) of each micro-batch: its newest logical
        batch so far, and its clicks that belong to an earlier day."""
        return self.spark.read.schema("epoch long, newest long, late_clicks long").json(self.progress)

    # --- final views -------------------------------------------------------
    def blacklist(self) -> DataFrame:
        return self.bans.current()

    def admitted_clicks(self) -> DataFrame:
        return self.admitted.read().drop("epoch")

    def user_ad_counters(self) -> DataFrame:
        return self.counters.current().drop("slot")

    def area_city_clicks(self) -> DataFrame:
        return self.totals.current().drop("slot")

    def area_top3_ads(self) -> DataFrame:
        return self.store.current().filter(F.col("kv_key").startswith(KV_TOP3_PREFIX)).select(
            "day", F.col("kv_field").alias("area"), F.col("entry.text").alias("top3"))

    def reject_records(self) -> DataFrame:
        return self.rejects.read().drop("epoch")

    def store_contents(self) -> DataFrame:
        """The key-value store: (kv_key, kv_field, value), all of them strings.

        Fields print alike when a value contains the separator. Counters then
        add, as increments of one counter would; of totals the larger one stays.
        """
        amount = F.when(F.col("kv_key").startswith(KV_COUNTER_PREFIX), F.sum("entry.amount")).otherwise(F.max("entry.amount"))
        return self.store.current().groupBy("kv_key", "kv_field").agg(
            F.coalesce(F.max("entry.text"), amount.cast("string")).alias("value"))


def store_entries(rows: DataFrame, epoch: int, key: Column, field: Column, source: list[str], amount=None, text=None) -> DataFrame:
    """Rows as entries of the store, written by batch ``epoch``."""
    entry = F.struct(
        F.lit(epoch).cast("bigint").alias("version"), F.lit(amount).cast("bigint").alias("amount"),
        F.lit(text).cast("string").alias("text"))
    return rows.select(
        day_slot(), "day", key.alias("kv_key"), field.alias("kv_field"),
        F.array(*source).cast("array<string>").alias("source"), entry.alias("entry"))


def stored_top_ads(entries: DataFrame) -> DataFrame:
    """(day, area, ads_id, clicks) of the top ads in the store."""
    ads_of = F.explode(F.from_json("entry.text", "array<map<string,bigint>>")).alias("ad")
    return entries.filter(F.col("kv_key").startswith(KV_TOP3_PREFIX)).select("day", F.col("kv_field").alias("area"), ads_of).select(
        "day", "area", F.get(F.map_keys("ad"), F.lit(0)).alias("ads_id"), F.get(F.map_values("ad"), F.lit(0)).alias("clicks"))


def _run_together(*writes) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all of
    them; the first failure is raised."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(w) for w in writes]:
            future.result()


def added_to(deltas: DataFrame, before: DataFrame, keys: list[str]) -> DataFrame:
    """Absolute values of the keys in ``deltas``: what was there before plus this batch's clicks."""
    known = before.select(*keys, F.col("clicks").alias("_before"))
    return null_safe_join(deltas, known, keys).select(
        *keys, (F.col("clicks") + F.coalesce("_before", F.lit(0))).alias("clicks"))


def process_batch(records: DataFrame, epoch: int, state: AdsJobState, config: AdsJobConfig) -> None:
    """Advance the job by one micro-batch of records
    (log_partition, log_offset, ingest_ts, line)."""
    by_ingest = config.batch_mode == "ingest"
    batch = ingest_batch("ingest_ts", config.batch_seconds) if by_ingest else F.lit(epoch).cast("bigint")
    # Lines are split once; accepted clicks and rejects both come from here.
    tagged = ads.tag_records(records).withColumn("batch", batch).persist()
    cached = [tagged]
    try:
        clicks = ads.accepted(tagged, keep=("log_partition", "log_offset", "batch"))
        # Today's slot and those of the few old days that late clicks revise.
        slots, oldest, newest, late = tagged.filter("reason is null").agg(
            F.collect_set(day_slot()), F.min("batch"), F.max("batch"), F.count_if(ads.is_late())).first()
        finished = state.newest_batch(epoch)
        if by_ingest and None not in (finished, oldest) and oldest < finished:
            raise RecordsOutOfOrder(f"a click of batch {oldest} arrived after batch {finished}; its bans are already decided")
        prior_counters = state.counters.as_of(epoch, only=slots)
        step = bl.advance(
            clicks, config.threshold, prior_counters=prior_counters.drop("slot"), prior_bans=state.bans.as_of(epoch),
        )
        new_bans = step.new_bans.persist()
        admitted = step.admitted.persist()
        counters = step.counter_deltas.persist()
        cached += [new_bans, admitted, counters]
        # Each of these writes computes what later ones take from the cache.
        if "admitted" in config.outputs:
            state.admitted.write(epoch, admitted)
        state.counters.write(epoch, counters.select(day_slot(), "*"))
        writes = [lambda: state.bans.write(epoch, new_bans)]
        if "rejects" in config.outputs:
            writes.append(lambda: state.rejects.write(epoch, ads.rejected(tagged)))
        if "totals" in config.outputs:
            delta = ads.area_city_ad_clicks(admitted).persist()
            cached.append(delta)
            writes.append(lambda: state.totals.write(epoch, delta.select(day_slot(), "*")))
        if "store" in config.outputs:
            changes = store_changes(epoch, state, slots, delta, added_to(counters, prior_counters, COUNTER_KEYS), new_bans)
            writes.append(lambda: state.store.write(epoch, changes))
        _run_together(*writes)
        newest = max((b for b in (finished, newest) if b is not None), default=None)
        write_text(state.spark, f"{state.progress}/{epoch}", json.dumps({"epoch": epoch, "newest": newest, "late_clicks": late}))
    finally:
        for df in cached:
            df.unpersist()


def store_changes(
    epoch: int, state: AdsJobState, slots: list[int], delta: DataFrame, counters: DataFrame, new_bans: DataFrame,
) -> DataFrame:
    """The entries of the key-value store that a batch changes."""
    before = state.totals.as_of(epoch, only=slots)
    day = F.coalesce(F.date_format("day", "yyyy-MM-dd"), F.lit(""))
    totals = added_to(delta, before, TOTAL_KEYS)
    # Of the other ads only those that were on top can stay there.
    ad_keys = ["day", "area", "ads_id"]
    same_ads = null_safe_join(before.select(delta.columns), delta.select(ad_keys).distinct(), ad_keys, "left_semi")
    changed = ads.area_ad_clicks_from_totals(same_ads.unionByName(delta))
    top3 = ads.top_ads_as_json(ads.updated_top_ads(stored_top_ads(state.store.as_of(epoch, only=slots)), changed))
    bans = new_bans.select("user_id", F.lit(None).cast("date").alias("day"))
    amount, field = F.col("clicks"), F.concat_ws
    return (
        store_entries(totals, epoch, F.lit(KV_TOTALS_KEY), field(":", day, "area", "city", "ads_id"), TOTAL_KEYS[1:], amount)
        .union(store_entries(counters, epoch, F.concat(F.lit(KV_COUNTER_PREFIX), day), field("_", "user_id", "ads_id"), COUNTER_KEYS[1:], amount))
        .union(store_entries(top3, epoch, F.concat(F.lit(KV_TOP3_PREFIX), day), F.col("area"), [], text=F.col("top3")))
        .union(store_entries(bans, epoch, F.lit(KV_BLACKLIST_KEY), F.col("user_id"), []))
    )


def start(
    spark: SparkSession, source: DataFrame, config: AdsJobConfig,
    trigger: dict | None = None, query_name: str | None = None,
    records_of: Callable[[DataFrame], DataFrame] = lambda batch: batch,
):
    """Start the job on a streaming DataFrame of records, or of what
    ``records_of`` turns into records, one micro-batch at a time."""
    state = AdsJobState(spark, config.work_dir, config.fold_every)
    writer = (
        source.writeStream.foreachBatch(lambda df, e: process_batch(records_of(df), e, state, config))
        .option("checkpointLocation", state.checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(), state


def run_available(
    spark: SparkSession, source: DataFrame, config: AdsJobConfig, timeout_s: int | None = None
) -> AdsJobState:
    """Process everything the source holds now, then stop. ``timeout_s`` limits the wait if given."""
    query, state = start(spark, source, config, trigger={"availableNow": True})
    try:
        finished = query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination() is None
    finally:
        # Deregister the query so a later run may reuse its checkpoint.
        query.stop()
    if not finished:
        raise TimeoutError(f"streaming job did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise query.exception()
    return state


def run_log(spark: SparkSession, data_dir: str, config: AdsJobConfig, hours: float, share: float = 1.0) -> AdsJobState:
    """Run the job over the stored log as a live source delivers it: each
    micro-batch holds the next ``hours`` of ingest time.

    Ends at the log's newest record, or after the first ``share`` of its time.
    A later run with the same work folder goes on from there.
    """
    source = replay.ingest_ranges(spark, data_dir, hours, share)
    query, state = start(
        spark, source, config, trigger={"processingTime": "0 seconds"}, records_of=lambda r: replay.records_in(r, data_dir))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return state


# --- the job over a stored record table --------------------------------------

def replay_table(
    spark: SparkSession, data_dir: str, threshold: int = bl.DEFAULT_THRESHOLD,
    batch_mode: str = "ingest", work_dir: str | None = None, outputs: tuple[str, ...] = OUTPUTS,
) -> AdsJobState:
    """Run the job over the stored record table as a stream.

    All files form one micro-batch: files don't hold the log in ingest order,
    and bans depend on that order.
    """
    config = AdsJobConfig(work_dir or new_work_dir(spark, "ads-job"), threshold, batch_mode, outputs=outputs)
    source = streams.record_table_stream(spark, data_dir)
    return run_available(spark, source, config)


def blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Banned users with the batch that banned them."""
    return replay_table(spark, data_dir, outputs=()).blacklist()


def admitted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, outputs=("admitted",)).admitted_clicks()


def user_ad_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, outputs=()).user_ad_counters()


def area_city_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, outputs=("totals",)).area_city_clicks()


def area_city_clicks_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admitted clicks by hour: shows how a day's state would divide."""
    return ads.area_city_clicks_by_hour(admitted_clicks(spark, data_dir))


def area_daily_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_city_clicks(spark, data_dir).groupBy("day", "area").agg(F.sum("clicks").alias("clicks"))


def area_top3_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay_table(spark, data_dir, outputs=("totals", "store")).area_top3_ads()


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the job could not parse, as written to its quarantine table
    beside the other outputs, with partition, offset, line and reason."""
    return replay_table(spark, data_dir, outputs=("rejects",)).reject_records()


def realtime_ads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with all its outputs; returns the final running totals."""
    return replay_table(spark, data_dir).area_city_clicks()


def restarted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals of a job that is stopped twice on its way through the log
    and each time goes on from its stored position."""
    config = AdsJobConfig(new_work_dir(spark, "restarted-job"), outputs=("totals",))
    for share in (0.3, 0.7, 1.0):
        state = run_log(spark, data_dir, config, hours=240, share=share)
    return state.area_city_clicks()


def user_clicks(state: AdsJobState) -> DataFrame:
    """(user_id, banned, clicks): every user's admitted clicks."""
    banned = state.blacklist().select("user_id", F.lit(True).alias("banned"))
    clicks = state.user_ad_counters().groupBy("user_id").agg(F.sum("clicks").alias("clicks"))
    return clicks.join(banned, "user_id", "left").select("user_id", F.coalesce("banned", F.lit(False)).alias("banned"), "clicks")


def live_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's admitted clicks when the log arrives day by day, so that a
    banned user's next clicks are dropped."""
    config = AdsJobConfig(new_work_dir(spark, "live-job"), batch_mode="epoch", outputs=("totals",))
    return user_clicks(run_log(spark, data_dir, config, hours=23.9))


# --- the key-value store -------------------------------------------------------

def key_value_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's contents after the job has published every batch of the log to it."""
    config = AdsJobConfig(new_work_dir(spark, "store-job"), outputs=("totals", "store"))
    return run_log(spark, data_dir, config, hours=240).store_contents()


def stored(state: AdsJobState, key: str, kind: str) -> DataFrame:
    """The part of the store whose keys begin with ``key``, its values as ``kind``."""
    return state.store_contents().filter(F.col("kv_key").startswith(key)).withColumn("value", F.col("value").cast(kind))


def stored_members(state: AdsJobState) -> DataFrame:
    """The blacklist as a set: (kv_key, member)."""
    return stored(state, KV_BLACKLIST_KEY, "string").select("kv_key", F.col("kv_field").alias("member"))


def kv_area_city_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(replay_table(spark, data_dir, outputs=("totals", "store")), KV_TOTALS_KEY, "bigint")


def kv_area_top3_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(replay_table(spark, data_dir, outputs=("totals", "store")), KV_TOP3_PREFIX, "string")


def kv_user_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(replay_table(spark, data_dir, outputs=("totals", "store")), KV_COUNTER_PREFIX, "bigint")


def kv_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_members(replay_table(spark, data_dir, outputs=("totals", "store")))


# --- ingest only -------------------------------------------------------------------

def ingest_records(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the record table into a Parquet sink of parsed clicks with their
    log position; the sink's own log makes the output exactly-once, and the
    checkpoint makes a restart skip processed records."""
    work = work_dir or new_work_dir(spark, "ads-ingest")
    parsed = ads.parse_records(
        streams.record_table_stream(spark, data_dir),
        keep=("log_partition", "log_offset", "ingest_ts"),
    ).select("log_partition", "log_offset", "ingest_ts", "ts", "area", "city", "user_id", "ads_id")
    query = (
        parsed.writeStream.format("parquet").option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/checkpoint").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.schema(parsed.schema).parquet(f"{work}/out")
