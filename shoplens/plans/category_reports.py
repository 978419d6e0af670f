"""Category and cohort jobs over a folder of input tables.

Each job takes a session, the folder holding ``<table>.parquet`` inputs and
its parameters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import categories as cat
from shoplens.operators import cohort as coh
from shoplens.operators import quality, tasks
from shoplens.operators.conditions import parse_conditions
from shoplens.session import new_work_dir
from shoplens.sources import tables as src

DEFAULT_COHORT = coh.Cohort()


def action_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action labelled click, order, pay or none."""
    return cat.classify(src.actions(spark, data_dir))


def category_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (date, session, category, action) row per category an action touches."""
    return cat.category_events(src.actions(spark, data_dir)).select(
        "date", "session_id", "category_id", "action"
    )


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_action_counts(src.actions(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_counts(src.actions(spark, data_dir))


def daily_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.daily_category_counts(src.actions(spark, data_dir))


def category_session_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.category_session_clicks(src.actions(spark, data_dir))


def filter_date_range(
    spark: SparkSession, data_dir: str,
    start_date: str | None = DEFAULT_COHORT.start_date, end_date: str | None = DEFAULT_COHORT.end_date,
) -> DataFrame:
    return coh.filter_date_range(src.actions(spark, data_dir), start_date, end_date)


def filter_age_range(
    spark: SparkSession, data_dir: str,
    start_age: int | None = DEFAULT_COHORT.start_age, end_age: int | None = DEFAULT_COHORT.end_age,
) -> DataFrame:
    return coh.filter_age_range(src.users(spark, data_dir), start_age, end_age)


def cohort_actions(
    spark: SparkSession, data_dir: str, conditions: str | dict | None = None
) -> DataFrame:
    """Actions of the cohort given by a task's JSON conditions."""
    cohort = coh.Cohort.from_conditions(conditions if conditions is not None else coh.DEFAULT_CONDITIONS)
    return coh.cohort_actions(src.actions(spark, data_dir), src.users(spark, data_dir), cohort)


def category_top10(
    spark: SparkSession, data_dir: str, cohort: coh.Cohort = DEFAULT_COHORT, k: int = 10
) -> DataFrame:
    """Top categories by clicks, then orders, then payments, over the cohort."""
    return cat.category_top10(src.actions(spark, data_dir), src.users(spark, data_dir), cohort, k)


def category_top10_sessions(
    spark: SparkSession, data_dir: str, cohort: coh.Cohort = DEFAULT_COHORT, k: int = 10
) -> DataFrame:
    """For each top category, the sessions of the cohort that clicked it most."""
    return cat.category_top10_sessions(
        src.actions(spark, data_dir), src.users(spark, data_dir), cohort, k
    )


def top_category_clicks(
    spark: SparkSession, data_dir: str, categories: DataFrame | None = None
) -> DataFrame:
    """Click rows in the given categories; by default the top 10 over all
    actions of known users."""
    acts = src.actions(spark, data_dir)
    if categories is None:
        categories = cat.category_top10(acts, src.users(spark, data_dir), coh.Cohort.open())
    return cat.top_category_clicks(acts, categories)


def task_conditions_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_conditions(src.task_conditions(spark, data_dir))


def category_top10_all_tasks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return tasks.category_top10_all_tasks(
        src.actions(spark, data_dir), src.users(spark, data_dir),
        src.task_conditions(spark, data_dir), k,
    )


def category_top10_sessions_all_tasks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return tasks.category_top10_sessions_all_tasks(
        src.actions(spark, data_dir), src.users(spark, data_dir),
        src.task_conditions(spark, data_dir), k,
    )


def actions_typed(
    spark: SparkSession, data_dir: str, quarantine_path: str | None = None
) -> DataFrame:
    """Actions bound to the fixed schema (a missing column fails) with typed
    date and time columns. Rows that fail to parse are written, with their
    reason, to a quarantine table at ``quarantine_path`` (default: a fresh
    folder of the work area) and left out of the result."""
    typed = quality.typed_actions(src.actions(spark, data_dir))
    path = quarantine_path or new_work_dir(spark, "actions-quarantine")
    typed.quarantine.write.mode("overwrite").parquet(path)
    return typed.rows


def actions_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.typed_actions(src.actions(spark, data_dir)).quarantine


def dimension_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dimension_orphans(
        src.actions(spark, data_dir), src.users(spark, data_dir),
        src.products(spark, data_dir), src.cities(spark, data_dir),
    )


def area_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.area_category_counts(src.actions(spark, data_dir), src.cities(spark, data_dir))


def approx_area_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_area_daily_users(src.actions(spark, data_dir), src.cities(spark, data_dir))


def with_task_id(df: DataFrame, task_id: str) -> DataFrame:
    """Tag every row with one run's task id (a literal, not a per-row id)."""
    return df.select(F.lit(task_id).alias("task_id"), *df.columns)
