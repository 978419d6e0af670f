"""Column expressions over action rows: classification and id lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLICK, ORDER, PAY, NONE = "click", "order", "pay", "none"

# A token of an id list is a base-10 integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Characters that are trimmed from values typed by people or written by clients.
WHITE_SPACE = " \t\n\r\f\x0b"


def is_click(click_category_id: str | Column = "click_category_id") -> Column:
    """A click has a category id that is present and not -1; 0 counts."""
    c = F.col(click_category_id) if isinstance(click_category_id, str) else click_category_id
    return c.isNotNull() & (c != F.lit(-1))


def has_list(ids: str | Column) -> Column:
    """An id list is used when it is present and not the empty string."""
    c = F.col(ids) if isinstance(ids, str) else ids
    return c.isNotNull() & (c != F.lit(""))


def action_kind() -> Column:
    """First matching rule wins: click, then order, then pay, else none."""
    return (
        F.when(is_click(), F.lit(CLICK))
        .when(has_list("order_category_ids"), F.lit(ORDER))
        .when(has_list("pay_category_ids"), F.lit(PAY))
        .otherwise(F.lit(NONE))
    )


def id_list(ids: str | Column) -> Column:
    """Parse a comma-separated id string into ``array<bigint>``.

    Tokens are trimmed; empty and non-integer tokens are dropped and repeats
    kept, so ``"2, 3,3,x,"`` gives ``[2, 3, 3]``.
    """
    c = F.col(ids) if isinstance(ids, str) else ids
    tokens = F.transform(F.split(c, ","), lambda t: F.trim(t, F.lit(WHITE_SPACE)))
    parsed = F.transform(
        tokens, lambda t: F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))
    )
    return F.filter(parsed, lambda x: x.isNotNull())


def event_categories(kind: Column) -> Column:
    """Categories an action touches, given its kind: one for a click, the
    selected list for an order or payment, none otherwise."""
    return (
        F.when(kind == F.lit(CLICK), F.array(F.col("click_category_id")))
        .when(kind == F.lit(ORDER), id_list("order_category_ids"))
        .when(kind == F.lit(PAY), id_list("pay_category_ids"))
    )
