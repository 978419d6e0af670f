"""Task conditions: each report task's cohort bounds as JSON, parsed in Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import INTEGER_PATTERN, WHITE_SPACE

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

OBJECT_PATTERN = r"(?s)^\s*\{.*\}\s*\z"

KEYS = (("startDate", "start_date"), ("endDate", "end_date"),
        ("startAge", "start_age"), ("endAge", "end_age"))


def _whole_object(text: Column) -> Column:
    """Whether a text is one JSON object. from_json ignores what follows a
    value, so the text is read as one of two items, of which the second must be there."""
    items = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", {"allowSingleQuotes": "false"})
    return text.rlike(OBJECT_PATTERN) & (F.size(items) == 2) & (F.get(items, F.lit(1)) == "end")


def _value(params: Column, key: str) -> Column:
    """The trimmed value of ``key``, the last one if it is repeated; missing, null and blank become null."""
    named = F.filter(F.map_entries(params), lambda e: e["key"] == key)
    v = F.trim(F.try_element_at(named, F.lit(-1))["value"], F.lit(WHITE_SPACE))
    return F.when(v != F.lit(""), v)


def _parse_date(v: Column) -> Column:
    return F.when(v.rlike(DATE_PATTERN), F.try_to_date(v, "yyyy-MM-dd"))


def _parse_int(v: Column) -> Column:
    return F.when(v.rlike(INTEGER_PATTERN), v.try_cast("int"))


def parse_conditions(tasks: DataFrame) -> DataFrame:
    """One row per task: typed bounds, ``valid`` and the first problem found.

    A bound that parsed is returned even when the task is invalid. Problems,
    in the order checked: a null or non-object task_param, an unparsable
    value (startDate, endDate, startAge, endAge), then a start after its end.
    """
    params = F.when(
        _whole_object(F.col("task_param")),
        F.from_json(F.col("task_param"), "map<string,string>", {"allowSingleQuotes": "false"}),
    )
    raw = {out: _value(F.col("_params"), key) for key, out in KEYS}
    parsed = {
        "start_date": _parse_date(raw["start_date"]),
        "end_date": _parse_date(raw["end_date"]),
        "start_age": _parse_int(raw["start_age"]),
        "end_age": _parse_int(raw["end_age"]),
    }
    with_params = tasks.select("task_id", "task_param", params.alias("_params"))
    staged = with_params.select(
        "task_id", "task_param", "_params",
        *[raw[k].alias(f"_raw_{k}") for k in parsed],
        *[v.alias(k) for k, v in parsed.items()],
    )

    def bad(name, key):
        return F.col(f"_raw_{name}").isNotNull() & F.col(name).isNull(), f"bad {key}"

    checks = [
        (F.col("task_param").isNull(), "task_param is null"),
        (F.col("_params").isNull(), "task_param is not a JSON object"),
        *[bad(out, key) for key, out in KEYS],
        (F.col("start_date") > F.col("end_date"), "startDate after endDate"),
        (F.col("start_age") > F.col("end_age"), "startAge after endAge"),
    ]
    error = None
    for cond, message in checks:
        error = F.when(cond, F.lit(message)) if error is None else error.when(cond, F.lit(message))
    return staged.select(
        "task_id", "start_date", "end_date", "start_age", "end_age",
        error.isNull().alias("valid"), error.alias("error"),
    )


def valid_tasks(tasks: DataFrame) -> DataFrame:
    """Valid tasks with their bounds; dates as ``yyyy-MM-dd`` strings for
    comparison with the stored action dates."""
    return parse_conditions(tasks).where("valid").select(
        "task_id",
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        "start_age", "end_age",
    )


def within_task(date_col: Column, age_col: Column) -> Column:
    """Inclusive task bounds on a row's date and age; a null bound is open and
    a null age fails any set age bound."""
    return (
        (F.col("start_date").isNull() | (date_col >= F.col("start_date")))
        & (F.col("end_date").isNull() | (date_col <= F.col("end_date")))
        & (F.col("start_age").isNull() | (age_col >= F.col("start_age")))
        & (F.col("end_age").isNull() | (age_col <= F.col("end_age")))
    )
