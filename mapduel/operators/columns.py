"""Row and column selection shared by the contest, feature and scoring jobs.

These are the small steps every job repeats: keeping played rows, numbering
rows inside a group, rank gaps, picking splits, picking feature columns by
name or type, and filling columns a scorer expects but an input lacks.
All are column expressions or one window; none moves data to the driver
except the one-value mode used as a fill default.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults for columns a scorer expects but the input lacks: ranks take the
# first rank outside the tracked top 50, other numbers a neutral 0.5, and a
# text column its most common value in a base table, else "Unknown".
RANK_DEFAULT = 50.0
NUMERIC_DEFAULT = 0.5
UNKNOWN = "Unknown"


def played_rows(rows: DataFrame, played: str = "map_was_played", winner: str | None = None) -> DataFrame:
    """Rows marked as played; with ``winner``, also a known winner."""
    cond = F.coalesce(F.col(played) == F.lit(True), F.lit(False))
    if winner is not None:
        cond = cond & F.col(winner).isNotNull()
    return rows.where(cond)


def number_in_group(rows: DataFrame, group: str | Sequence[str], order: Sequence[Column | str], out: str = "map_number") -> DataFrame:
    """1-based position of each row inside its group, in ``order``.

    One shuffle by the group; a group's rows are numbered in one task, so
    ``group`` must be small per key (a match's maps), not a hot entity.
    """
    keys = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(out, F.row_number().over(w).cast("int"))


def rank_gap(rows: DataFrame, rank_a: str = "team_A_rank", rank_b: str = "team_B_rank") -> DataFrame:
    """``rank_diff = rank_a - rank_b`` and ``abs_rank_diff``."""
    diff = (F.col(rank_a) - F.col(rank_b)).cast("int")
    return rows.withColumn("rank_diff", diff).withColumn("abs_rank_diff", F.abs(F.col("rank_diff")).cast("int"))


def select_split(
    rows: DataFrame,
    splits: Sequence[str],
    split_col: str = "split_row",
    segment: str | None = None,
    segment_col: str = "map",
) -> DataFrame:
    """Rows of the given splits, optionally of one segment (map)."""
    out = rows.where(F.col(split_col).isin(*splits))
    if segment is not None:
        out = out.where(F.col(segment_col) == F.lit(segment))
    return out


def feature_columns(schema: T.StructType, names: Sequence[str] | None = None, kind: str | None = None) -> list[str]:
    """Column names picked from ``schema``.

    ``names``: the listed names that exist, in list order.  ``kind``:
    ``"numeric"`` or ``"string"`` columns in schema order.  Both: listed
    names of that kind.
    """
    types = {f.name: f.dataType for f in schema.fields}
    picked = [n for n in names if n in types] if names is not None else list(types)
    if kind == "numeric":
        picked = [n for n in picked if isinstance(types[n], T.NumericType)]
    elif kind == "string":
        picked = [n for n in picked if isinstance(types[n], T.StringType)]
    elif kind is not None:
        raise ValueError(f"kind must be 'numeric' or 'string', not {kind!r}")
    return picked


def select_features(
    rows: DataFrame, names: Sequence[str] | None = None, kind: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """``keep`` columns, then the feature columns picked by
    :func:`feature_columns`."""
    picked = [c for c in feature_columns(rows.schema, names, kind) if c not in keep]
    return rows.select(*keep, *picked)


def most_common(base: DataFrame, col: str) -> str | None:
    """The most frequent non-null value of ``col`` (ties: the smallest).

    Counted per value in a distributed aggregate; only the top value
    reaches the driver.
    """
    top = (
        base.where(F.col(col).isNotNull())
        .groupBy(col)
        .count()
        .orderBy(F.col("count").desc(), F.col(col).asc())
        .limit(1)
        .collect()
    )
    return str(top[0][0]) if top else None


def fill_absent_columns(
    rows: DataFrame,
    numeric: Sequence[str] = (),
    categorical: Sequence[str] = (),
    base: DataFrame | None = None,
    rank_default: float = RANK_DEFAULT,
    numeric_default: float = NUMERIC_DEFAULT,
    unknown: str = UNKNOWN,
) -> DataFrame:
    """Add each expected column that ``rows`` lacks.

    A missing numeric column whose name mentions ``rank`` gets
    ``rank_default``, any other ``numeric_default``.  A missing categorical
    column gets its most common value in ``base`` (when ``base`` has it),
    else ``unknown``.  Present columns are left as they are.
    """
    have = set(rows.columns)
    added: dict[str, Column] = {}
    for c in numeric:
        if c not in have:
            added[c] = F.lit(rank_default if "rank" in c else numeric_default).cast("double")
    for c in categorical:
        if c not in have:
            value = most_common(base, c) if base is not None and c in base.columns else None
            added[c] = F.lit(value if value is not None else unknown).cast("string")
    return rows.withColumns(added) if added else rows
