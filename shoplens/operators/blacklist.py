"""The click-abuse blacklist over ordered micro-batches.

Rules: batches are processed in order. A click in batch ``b`` is admitted
unless its user was banned in an earlier batch. After each batch, counters
per (day, user, ad) add that batch's admitted clicks, and a user with any
counter at or above the threshold is banned with that batch; bans cover all
days and ads and never expire. The crossing batch is counted whole.

A user's ban depends only on that user's own clicks, so the sequential rule
has a closed form that Spark can evaluate in parallel: per (day, user, ad),
the ban batch is the first batch whose running count (prior counter plus this
run's batches so far) reaches the threshold, and a user's ban batch is the
earliest over their counters. Until then every click of the user is
admitted. Counts are first reduced to one row per (user, day, ad, batch), so
a burst of clicks never becomes a large window partition.

``advance`` applies the rule to any number of consecutive batches given the
state after the batches before them, so a streaming job can call it once per
micro-batch (each holding one or many logical batches) and a backfill can call
it once over the whole log; both give the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.operators.joins import null_safe_join
from shoplens.operators.ranking import sized_broadcast

DEFAULT_THRESHOLD = 100


@dataclass
class BlacklistStep:
    admitted: DataFrame      # admitted clicks, input columns kept
    counter_deltas: DataFrame  # (day, user_id, ads_id, clicks) added by this step
    new_bans: DataFrame      # (user_id, ban_batch) first banned in this step


def advance(
    clicks: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    prior_counters: DataFrame | None = None,
    prior_bans: DataFrame | None = None,
    batch_col: str = "batch",
    weight_col: str | None = None,
) -> BlacklistStep:
    """Apply the blacklist rule to ``clicks`` (columns day, user_id, ads_id and
    ``batch_col``), continuing from ``prior_counters`` (day, user_id, ads_id,
    clicks) and ``prior_bans`` (user_id, ban_batch) of earlier batches.

    With ``weight_col`` each input row stands for that many clicks, so the
    rule can run on clicks already counted per (user, day, ad, batch, ...).
    """
    c = clicks
    clicks_of = F.count(F.lit(1)) if weight_col is None else F.sum(weight_col)
    if prior_bans is not None:
        bans = sized_broadcast(prior_bans.select("user_id", F.col("ban_batch").alias("_prior_ban")))
        c = c.join(bans, "user_id", "left")
        # A click in the ban batch itself is admitted (a logical batch may be
        # split across micro-batches); later batches of a banned user are not.
        c = c.where(F.col("_prior_ban").isNull() | (F.col(batch_col) <= F.col("_prior_ban")))
    else:
        c = c.withColumn("_prior_ban", F.lit(None).cast("bigint"))

    # Users already banned cannot be banned again; only the others compete.
    per_batch = (
        c.where(F.col("_prior_ban").isNull())
        .groupBy("user_id", "day", "ads_id", F.col(batch_col).alias("_b"))
        .agg(clicks_of.alias("_n"))
    )
    if prior_counters is not None:
        base = prior_counters.select(
            "user_id", "day", "ads_id", F.col("clicks").alias("_base")
        )
        per_batch = null_safe_join(per_batch, base, ["user_id", "day", "ads_id"])
    else:
        per_batch = per_batch.withColumn("_base", F.lit(0).cast("bigint"))

    w = Window.partitionBy("user_id", "day", "ads_id").orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_batch.withColumn(
        "_running", F.coalesce(F.col("_base"), F.lit(0)) + F.sum("_n").over(w)
    )
    new_bans = (
        running.where(F.col("_running") >= F.lit(threshold))
        .groupBy("user_id")
        .agg(F.min("_b").alias("ban_batch"))
    )

    admitted = c.join(
        new_bans.select("user_id", F.col("ban_batch").alias("_new_ban")), "user_id", "left"
    ).where(F.col("_new_ban").isNull() | (F.col(batch_col) <= F.col("_new_ban")))
    admitted = admitted.drop("_prior_ban", "_new_ban").select(*clicks.columns)

    counter_deltas = admitted.groupBy("day", "user_id", "ads_id").agg(
        clicks_of.cast("bigint").alias("clicks")
    )
    return BlacklistStep(admitted, counter_deltas, new_bans)
