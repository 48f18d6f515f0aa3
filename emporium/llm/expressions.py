"""Column expressions that several corpus operators share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: the ASCII characters space, tab, line feed, vertical tab, form feed and return.
SPACES = r"[\x20\x09-\x0D]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once per row however often use refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACES}+"), lambda w: w != "")


def lower_ascii(text: Column) -> Column:
    """The text with A to Z in lower case and all else unchanged; for short texts."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
