"""Parsing of ';'-separated order messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 0-based position of the cost among the ';'-separated order fields.
COST_FIELD = 14
# A decimal number: optional sign, digits, optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def order_cost_text(line: str | Column = "line", sep: str = ";", index: int = COST_FIELD) -> Column:
    """The cost field of an order line, NULL when the line is too short."""
    c = F.col(line) if isinstance(line, str) else line
    return F.get(F.split(c, sep, -1), index)


def order_is_valid(line: str | Column = "line", sep: str = ";", index: int = COST_FIELD) -> Column:
    """True when the cost field exists, is not 'null' in any case, does not
    start with 'YH', and is a decimal number after trimming spaces."""
    t = order_cost_text(line, sep, index)
    ok = (
        t.isNotNull()
        & (F.lower(t) != "null")
        & ~t.startswith("YH")
        & F.trim(t).rlike(DECIMAL_TEXT)
    )
    return F.coalesce(ok, F.lit(False))


def order_cost(line: str | Column = "line", sep: str = ";", index: int = COST_FIELD) -> Column:
    """The cost of a valid order as a double, NULL otherwise."""
    t = order_cost_text(line, sep, index)
    return F.when(order_is_valid(line, sep, index), F.trim(t).cast("double"))
