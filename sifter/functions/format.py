"""Display formats: thousands separators, one-decimal percentages, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(c: Column) -> Column:
    """Whole number with comma thousands separators, e.g. -1,234,567."""
    return F.format_number(c, 0)


def one_decimal(c: Column) -> Column:
    """Number with exactly one decimal, correctly rounded from the double (0.25 gives 0.2)."""
    return F.regexp_replace(F.format_number(c, 1), ",", "")


def won(c: Column) -> Column:
    """Money in won: '84,311,656 원'."""
    return F.concat(thousands(c), F.lit(" 원"))


def percent_text(c: Column) -> Column:
    """A percentage with one decimal and a '%' sign."""
    return F.concat(one_decimal(c), F.lit("%"))


def shortened(c: Column | str, length: int) -> Column:
    """The first ``length`` characters followed by '...', which shorter text gets too."""
    return F.concat(F.substring(c, 1, length), F.lit("..."))


def labelled(name: Column, key: Column) -> Column:
    """'name (key)' label."""
    return F.concat(name, F.lit(" ("), key, F.lit(")"))
