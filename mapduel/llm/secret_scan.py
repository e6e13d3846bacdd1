"""Secrets in source code, configuration and prose.

Three fixed patterns find credentials by their form.  Beyond them, the text is
lexed into assignments: a target name and a literal, another name, or a sum of
both.  Literals are followed through names (``a = "..."`` and later
``db_password = a``), and a literal that reaches a target with a sensitive
name is scored by that name and by how much it looks like a credential.  So a
credential is found where it is written, even if the name beside it is
harmless.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapduel.llm import spans as sp

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")

LITERAL = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'"""
OPERAND = rf"(?:{LITERAL}|[A-Za-z0-9_$][A-Za-z0-9_$./=-]*+)"
# name, assignment sign, and one or more operands joined by plus signs
ASSIGNMENT = re.compile(rf"""(?<![\w.$-])([A-Za-z_$][\w.$-]*+)["']?[ \t]*+(?::=|=>|=|:)[ \t]*+({OPERAND}(?:[ \t]*+\+[ \t]*+{OPERAND})*+)""", re.ASCII)
OPERANDS = re.compile(OPERAND, re.ASCII)
NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")

# How strongly a part of a target name says that its value is a credential.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "pass": 0.7, "secret": 1.0, "token": 0.9,
    "apikey": 1.0, "credential": 0.9, "credentials": 0.9, "bearer": 0.8, "private": 0.5, "access": 0.4,
    "auth": 0.6, "signing": 0.5, "encryption": 0.5, "api": 0.4, "key": 0.5,
}
PLACEHOLDERS = re.compile(r"(?i)^(?:change.?me|example|sample|dummy|placeholder|your.*|none|null|true|false|x+|\*+|\.+|\$\{.*|<.*>|%.*%)$")
THRESHOLD = 0.6
# Leading characters by which placeholders are told; longer than any fixed one.
HEAD = 16


def name_score(name: str) -> float:
    """0 to 1: the parts of a name count as independent hints."""
    doubt = 1.0
    for part in NAME_PARTS.findall(name):
        doubt *= 1 - SENSITIVE.get(part.lower(), 0.0)
    return 1 - doubt


@dataclass(eq=False, slots=True)
class Value:
    """A literal, or a sum that refers to its parts, with what is needed to score it."""

    parts: tuple[Value, ...]
    span: tuple[int, int] | None
    size: int
    counts: Counter[str]
    head: str
    last: str


def literal(text: str, start: int, end: int) -> Value:
    return Value((), (start, end), end - start, Counter(text[start:end]), text[start : min(end, start + HEAD)], text[end - 1])


def joined(parts: list[Value]) -> Value:
    """The sum of one or more values; its cost doesn't grow with their length."""
    if len(parts) == 1:
        return parts[0]
    counts: Counter[str] = Counter()
    for part in parts:
        counts.update(part.counts)
    return Value(tuple(parts), None, sum(p.size for p in parts), counts, "".join(p.head for p in parts)[:HEAD], parts[-1].last)


def value_score(value: Value) -> float:
    """0 to 1: long, varied strings without spaces look like credentials."""
    if value.size < 8 or any(c.isspace() for c in value.counts):
        return 0.0
    # All characters that a longer value has stand for its middle.
    sample = value.head if value.size <= HEAD else value.head + "".join(value.counts) + value.last
    if PLACEHOLDERS.match(sample):
        return 0.0
    bits = -sum(n / value.size * math.log2(n / value.size) for n in value.counts.values())
    return min(1.0, bits / 2.5)


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a target with a sensitive name.

    Names are read in text order; a name holds the value last assigned to it.
    A value joined from several literals is scored as a whole and all its
    literals are reported.
    """
    known: dict[str, Value | None] = {}
    reported: set[Value] = set()
    for match in ASSIGNMENT.finditer(text):
        parts: list[Value | None] = []
        for operand in OPERANDS.finditer(text, *match.span(2)):
            start, end = operand.span()
            if text[start] in "\"'":
                if end - start > 2:
                    parts.append(literal(text, start + 1, end - 1))
            elif operand[0] in known:
                parts.append(known[operand[0]])
            elif match.span(2) == (start, end):
                parts.append(literal(text, start, end))  # an unquoted configuration value
        held = [part for part in dict.fromkeys(parts) if part]
        value = known[match[1]] = joined(held) if held else None
        if value and (named := name_score(match[1])) >= THRESHOLD and named * value_score(value) >= THRESHOLD:
            # Parts that were reported before are not followed again.
            waiting = [value]
            while waiting:
                if (part := waiting.pop()) not in reported:
                    reported.add(part)
                    waiting.extend(part.parts)
    return sorted({part.span for part in reported if part.span})


def secrets_in(text: str) -> list[tuple[str, int, int]]:
    """All spans of one text; a literal inside a span found by its form is not repeated."""
    found = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX_RUN.finditer(text)]
    if "=" in text or ":" in text:
        covered, reach = deque(sorted((s, e) for _, s, e in found)), 0
        for start, end in sensitive_literals(text):
            while covered and covered[0][0] <= start:
                reach = max(reach, covered.popleft()[1])
            if reach < end:
                found.append(("literal", start, end))
    return sp.in_order(found, KINDS)


def find_secrets(docs: DataFrame, text: str = "text", found: str = "secrets") -> DataFrame:
    """``docs`` with the spans of secrets in each text, in order, in column ``found``.

    A null or empty text has none.  Repeated rows get equal spans.  A column
    already named ``found`` is replaced.
    """

    @F.arrow_udf(f"array<{sp.SPAN}>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": s, "end": e} for k, s, e in secrets_in(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.withColumn(found, scan(F.col(text)))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by pattern, a digest of the pattern spans and all spans as text."""
    found = F.col("secrets")
    return find_secrets(docs.select("doc_id", "text")).select(
        "doc_id",
        *(sp.count_of(found, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sp.digest(found, BASE_KINDS).alias("base_sha256"),
        sp.as_text(found).alias("spans"),
        sp.count_of(found, "literal").alias("n_literal"),
    )
