"""Column helpers for arrays and texts that stay inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# What separates words: blank, tab, newline, vertical tab, form feed, return.
ASCII_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column | str) -> Column:
    """The words of a text between ASCII white space; none for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), ASCII_SPACE), "")


def window_hashes(items: Column, width: int) -> Column:
    """A 64-bit hash of every run of ``width`` neighbouring items, in order."""
    last = F.size(items) - (width - 1)
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(items, i, width)))
    return F.when(last > 0, runs).otherwise(F.array().cast("array<bigint>"))
