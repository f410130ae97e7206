"""Value conversions: typed reads of text columns, phone masking and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(20,2)"

# Mask appended to the first four characters of a phone number.
PHONE_MASK = "********"


def trimmed_decimal(text: Column, dtype: str = MONEY) -> Column:
    """Text trimmed and read as a decimal; null when it is not a number."""
    return F.trim(text).try_cast(dtype)


def trimmed_int(text: Column, dtype: str = "int") -> Column:
    """Text trimmed and read as an integer type; null when it is not an integer."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?[0-9]+$"), trimmed.try_cast(dtype))


def mask_phone(tel: Column) -> Column:
    """First four characters followed by exactly eight asterisks; null stays null."""
    return F.concat(F.substring(tel, 1, 4), F.lit(PHONE_MASK))


def share_percent(part: Column, total: Column) -> Column:
    """Percentage to one decimal, halves rounded up: ``floor(n * 1000 / total + 0.5) / 10``.

    Computed in doubles in that order of operations; 0.0 when the total is 0.
    """
    ratio = F.try_divide(part.cast("double") * F.lit(1000.0), total.cast("double"))
    return F.coalesce(F.floor(ratio + F.lit(0.5)) / F.lit(10.0), F.lit(0.0))
