"""Team-name normalisation against an alias dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapduel.functions.text import strip_ws, title_case


def normalize_names(
    df: DataFrame,
    aliases: DataFrame,
    columns: dict[str, str],
    fallback: str = "keep",
    alias_col: str = "alias",
    canonical_col: str = "canonical",
) -> DataFrame:
    """Add a cleaned name column for each ``{output: input}`` pair.

    The name is stripped of outer white space (null counts as empty); an
    empty name stays ``""``; a name whose lower-case form is a known alias
    becomes the canonical name; any other name is kept (``fallback="keep"``)
    or title-cased (``fallback="title"``).

    ``aliases`` is a dimension table; the caller may mark it for broadcast.
    """
    if fallback not in ("keep", "title"):
        raise ValueError("fallback must be 'keep' or 'title'")
    lookup = aliases.select(F.col(alias_col).alias("__alias"), F.col(canonical_col).alias("__canonical"))
    for out, src in columns.items():
        stripped = F.coalesce(strip_ws(F.col(src)), F.lit(""))
        df = df.withColumn("__stripped", stripped)
        df = df.join(lookup, F.lower(df["__stripped"]) == lookup["__alias"], "left")
        other = df["__stripped"] if fallback == "keep" else title_case(df["__stripped"])
        df = df.withColumn(
            out,
            F.when(df["__stripped"] == "", F.lit("")).otherwise(F.coalesce(df["__canonical"], other)),
        ).drop("__stripped", "__alias", "__canonical")
    return df


def name_table(raw_names: DataFrame, aliases: DataFrame, raw_col: str = "raw") -> DataFrame:
    """For distinct raw names: the kept-case and the title-case clean names."""
    distinct = raw_names.select(raw_col).distinct()
    out = normalize_names(distinct, aliases, {"name": raw_col}, fallback="keep")
    out = normalize_names(out, aliases, {"name_title": raw_col}, fallback="title")
    return out.select(raw_col, "name", "name_title")
