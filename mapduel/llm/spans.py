"""Marked stretches of text: one shape for every operator that finds some.

A span is ``kind``, ``start`` and ``end`` in code points, end exclusive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int>"


def in_order(spans: Iterable[tuple[str, int, int]], kinds: tuple[str, ...]) -> list[tuple[str, int, int]]:
    """Spans by start, then by the place of their kind in ``kinds``, then by end."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2]))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas; empty without spans."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digest(spans: Column, kinds: tuple[str, ...]) -> Column:
    """SHA-256 of the text form of the spans of the given kinds."""
    return F.sha2(as_text(of_kinds(spans, kinds)), 256)
