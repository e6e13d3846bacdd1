"""DuckDB statements that state what some queries return.

Each ``<query>.sql`` file reads the data set's tables as views named after
them.  Tests run the statement and the Spark job over the same folder and
compare the rows.  Statements over the contest table include it as a common
table expression from ``_contests.sql`` where they say ``{{contests}}``.
"""

from __future__ import annotations

from importlib import resources

_FRAGMENTS = {"{{contests}}": "_contests.sql"}


def _expand(text: str) -> str:
    for marker, fragment in _FRAGMENTS.items():
        if marker in text:
            text = text.replace(marker, resources.files(__package__).joinpath(fragment).read_text().strip())
    return text


def load(name: str) -> str:
    """The statement for query ``name``."""
    return _expand(resources.files(__package__).joinpath(f"{name}.sql").read_text())


def load_all() -> dict[str, str]:
    """Every statement, keyed by query name."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[: -len(".sql")]] = _expand(entry.read_text())
    return dict(sorted(out.items()))
