"""String expressions: white-space stripping, Python-style title case, map keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, newlines, carriage returns.
_OUTER_WS = r"^\s+|\s+$"
# A run of letters or a run of anything else; title case works run by run.
_LETTER_RUNS = r"(\p{L}+|\P{L}+)"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (``trim`` alone keeps tabs)."""
    return F.regexp_replace(c, _OUTER_WS, "")


def title_case(c: Column) -> Column:
    """Title case as Python's ``str.title``: in each run of letters the first
    is upper case and the rest lower case, so ``3DMAX`` becomes ``3Dmax``.

    ``initcap`` alone treats only spaces as word breaks; applying it to each
    letter run separately gives the run-by-run rule.
    """
    runs = F.regexp_extract_all(c, F.lit(_LETTER_RUNS), 1)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def drop_de_prefix_anywhere(c: Column) -> Column:
    """Remove every ``de_`` (case counts), as map slugs carry it."""
    return F.replace(c, F.lit("de_"), F.lit(""))


def segment_key(c: Column) -> Column:
    """Map key: every ``de_`` removed, outer white space stripped."""
    return strip_ws(drop_de_prefix_anywhere(c))


def segment_slug(c: Column) -> Column:
    """Lower-case slug of a map key, spaces as underscores."""
    return F.replace(F.lower(segment_key(c)), F.lit(" "), F.lit("_"))


def segment_display(c: Column) -> Column:
    """Title-case display name of a map key."""
    return title_case(segment_key(c))


def veto_map_name(c: Column) -> Column:
    """Map name of a veto-log row: stripped, a leading ``de_`` in any case
    removed, then first letter upper case and the rest lower case."""
    s = F.regexp_replace(strip_ws(c), r"^(?i)de_", "")
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))
