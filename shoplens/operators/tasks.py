"""Category reports for many tasks in one job.

Every valid task has its own cohort. The log is read once for all of them.
Events are counted between the bounds that occur in any task, and running sums
over dates and ages give the count below each bound. A task's counts are then
the difference between its bounds, so another task costs a few lookups, however
many days and ages it spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import is_click
from shoplens.operators.categories import (
    COUNT_COLUMNS, category_order, session_order, category_events, count_kinds,
)
from shoplens.operators.conditions import valid_tasks, within_task
from shoplens.operators.ranking import (
    BROADCAST_LIMIT_BYTES, estimated_bytes, grouped_top, sized_broadcast,
)
from shoplens.session import new_work_dir

# Where a bound stands among the values of its column: values that are set, then
# the end of those, then nulls, then the end of all.
_KNOWN, _ALL_KNOWN, _NULL, _ALL = range(4)


def _users_by_age(users: DataFrame) -> DataFrame:
    return users.select("user_id", "age")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table, which ends its plan."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _point(part: int, value: Column, side: int) -> Column:
    """A place on the line of values; ``side`` is 0 before ``value``, 1 at it, 2 behind it."""
    return F.struct(F.lit(part).alias("part"), value.alias("value"), F.lit(side).alias("side"))


def _range(kind: str, value_type: str) -> tuple[Column, Column]:
    """The places where a task's range of dates or ages begins (null: at the first value) and ends.

    An open end leaves out nulls only if the start is set.
    """
    start, end, none = F.col(f"start_{kind}"), F.col(f"end_{kind}"), F.lit(None).cast(value_type)
    low = F.when(start.isNotNull(), _point(_KNOWN, start, 0))
    high = (
        F.when(end.isNotNull(), _point(_KNOWN, end, 2))
        .when(start.isNotNull(), _point(_ALL_KNOWN, none, 0))
        .otherwise(_point(_ALL, none, 0))
    )
    return low, high


def _numbered(cells: DataFrame, corners: DataFrame, kind: str, value_type: str) -> tuple[DataFrame, DataFrame]:
    """Replace dates or ages by numbers: cells get the number of the first bound behind them, corners that of their bound.

    Cells between the same two bounds get the same number; those behind the last bound are dropped.
    """
    value = F.col(kind)
    at = F.when(value.isNull(), _point(_NULL, F.lit(None).cast(value_type), 1)).otherwise(_point(_KNOWN, value, 1))
    places = corners.select(F.col(kind).alias("place"), F.lit(1).alias("bound")).unionByName(
        cells.select(at.alias("place"), F.lit(0).alias("bound"))).distinct()
    # One row per day or age that occurs and per bound, so a single task can number them.
    line = Window.orderBy("place")
    numbers = places.select(
        "place", "bound",
        F.sum("bound").over(line).alias("_before"),
        F.sum("bound").over(line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_bounds"),
    )
    behind = numbers.where("bound = 0 AND _before < _bounds").select(
        "place", (F.col("_before") + 1).alias(f"{kind}_number"), F.col("_bounds").alias(f"{kind}_bounds"))
    exact = numbers.where("bound = 1").select(F.col("place").alias(kind), F.col("_before").alias(f"{kind}_number"))
    return (
        cells.withColumn("place", at).join(behind, "place").drop("place", kind),
        corners.join(exact, kind).drop(kind),
    )


def _running_sums(cells: DataFrame, kind: str, others: list[str]) -> DataFrame:
    """Counts of all cells up to each bound of ``kind``, for each group of ``others``."""
    number = F.col(f"{kind}_number")
    line = Window.partitionBy(*others).orderBy(number)
    following = F.coalesce(F.lead(number).over(line) - 1, F.col(f"{kind}_bounds"))
    return cells.select(
        *others,
        *[c for c in cells.columns if c.endswith("_bounds") and c != f"{kind}_bounds"],
        *[F.sum(c).over(line).alias(c) for c in COUNT_COLUMNS],
        F.sequence(number, following).alias("_numbers"),
    ).withColumn(f"{kind}_number", F.explode("_numbers")).drop("_numbers")


def category_top10_all_tasks(
    actions: DataFrame, users: DataFrame, tasks: DataFrame, k: int = 10
) -> DataFrame:
    """Per valid task, its top ``k`` categories by clicks, orders, payments."""
    per_user = count_kinds(
        category_events(actions, keep=("user_id", "date")), ["user_id", "date", "category_id"]
    )
    cells = per_user.join(sized_broadcast(_users_by_age(users)), "user_id").groupBy(
        "date", "age", "category_id"
    ).agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    # At most one row per day, age and category, read three times below; kept so that the log is read once.
    cells = _stored(cells, "category-cells")

    # The counts inside a rectangle of dates and ages follow from those below its four corners.
    date_low, date_high = _range("date", "string")
    age_low, age_high = _range("age", "int")
    corner = [
        F.struct(F.lit(sign).alias("sign"), date.alias("date"), age.alias("age"))
        for sign, date, age in [(1, date_high, age_high), (-1, date_low, age_high), (-1, date_high, age_low), (1, date_low, age_low)]
    ]
    corners = _stored(valid_tasks(tasks), "valid-tasks").select("task_id", F.explode(F.array(*corner)).alias("c")).select(
        "task_id", "c.*").where("date IS NOT NULL AND age IS NOT NULL")

    cells, corners = _numbered(cells, corners, "date", "string")
    cells, corners = _numbered(cells, corners, "age", "int")
    cells = cells.groupBy("category_id", "date_number", "date_bounds", "age_number", "age_bounds").agg(
        *[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    sums = _running_sums(cells, "date", ["category_id", "age_number"])
    sums = _running_sums(sums, "age", ["category_id", "date_number"])
    counts = corners.join(sums, ["date_number", "age_number"]).groupBy("task_id", "category_id").agg(
        *[F.sum(F.col("sign") * F.col(c)).alias(c) for c in COUNT_COLUMNS]
    ).where(" + ".join(COUNT_COLUMNS) + " > 0")
    return grouped_top(counts, ["task_id"], category_order(), k).select(
        "task_id", "category_id", *COUNT_COLUMNS
    )


def _possible_leaders(clicks: DataFrame, k: int) -> DataFrame:
    """Session counts per (category, date, age) without sessions that can't lead any task's list.

    A session on one date, by users of one age, counts in full or not at all. So
    behind ``k`` others of that date and age it is out for every task.
    """
    cells = clicks.groupBy("category_id", "session_id", "date", "age").agg(F.sum("click_count").alias("click_count"))
    cells = cells.withColumn("_cells", F.count(F.lit(1)).over(Window.partitionBy("category_id", "session_id")))
    single = grouped_top(cells.where("_cells = 1"), ["category_id", "date", "age"], session_order(), k)
    return single.unionByName(cells.where("_cells > 1")).drop("_cells")


def category_top10_sessions_all_tasks(
    actions: DataFrame, users: DataFrame, tasks: DataFrame, k: int = 10,
    top: DataFrame | None = None,
) -> DataFrame:
    """Per valid task and top category, the ``k`` sessions with most clicks."""
    if top is None:
        top = category_top10_all_tasks(actions, users, tasks)
    # At most k rows per task. As a written table its size is known, so it is
    # broadcast and the clicks aren't shuffled by their few categories.
    top = _stored(top, "top-categories")
    # Only categories on some task's top list can appear in the result; drop
    # the other clicks before they are counted and shuffled.
    wanted = sized_broadcast(top.select(F.col("category_id").alias("_top")).distinct())
    per_user = (
        actions.where(is_click())
        .join(wanted, F.col("click_category_id") == F.col("_top"), "left_semi")
        .groupBy("user_id", "date", "session_id", F.col("click_category_id").alias("category_id"))
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    with_age = _possible_leaders(per_user.join(sized_broadcast(_users_by_age(users)), "user_id"), k)
    # At most k categories per task, so the list is at most k times the task
    # table; when that table passes the size check the list is broadcast with
    # each task's bounds, and the date and age test runs inside the join.
    valid = valid_tasks(tasks)
    task_cats = top.select("task_id", "category_id").join(valid, "task_id").withColumnRenamed(
        "category_id", "_cat")
    size = estimated_bytes(valid)
    if size is not None and size * k <= BROADCAST_LIMIT_BYTES:
        task_cats = F.broadcast(task_cats)
    matched = with_age.join(
        task_cats,
        (F.col("category_id") == F.col("_cat")) & within_task(F.col("date"), F.col("age")),
    )
    counts = matched.groupBy("task_id", "category_id", "session_id").agg(
        F.sum("click_count").alias("click_count")
    )
    return grouped_top(counts, ["task_id", "category_id"], session_order(), k).select(
        "task_id", "category_id", "session_id", "click_count"
    )
