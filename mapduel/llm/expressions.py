"""Column expressions shared by the text operators that run without Python workers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = "[ \\t-\\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once per row.

    Inside the lambda of an array function an outer expression is computed
    again for every element; a lambda's own variable is not.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space; none for a null, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row's content; rows that are alike share it."""
    return F.xxhash64(*(F.struct(F.col(c), F.col(c).isNull()) for c in columns))


def free_names(rows: DataFrame, count: int) -> list[str]:
    """Names for ``count`` helper columns that no column of ``rows`` has."""
    taken = {c.lower() for c in rows.columns}
    names = (f"_{i}" for i in range(len(taken) + count))
    return [n for n in names if n not in taken][:count]
