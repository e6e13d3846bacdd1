"""Expressions for stored probabilities and scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Clipping bounds that keep log-loss finite for scores of exactly 0 or 1.
EPS = 1e-12


def finite_or_null(c: Column) -> Column:
    """NaN and +/- infinity become null.  (``NaN >= 0.5`` is true in Spark,
    so scores must be cleaned before thresholding.)"""
    return F.when(
        c.isNull() | F.isnan(c) | (c == float("inf")) | (c == float("-inf")), F.lit(None).cast("double")
    ).otherwise(c.cast("double"))


def clip_probability(c: Column, eps: float = EPS) -> Column:
    """Clip to ``[eps, 1 - eps]``; null stays null (``greatest`` and
    ``least`` alone would skip the null and return a bound)."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(eps)), F.lit(1.0 - eps)))


def log_loss_term(y: Column, p_clipped: Column) -> Column:
    """Per-row log-loss ``-y ln p - (1 - y) ln(1 - p)``."""
    return -(y * F.log(p_clipped) + (1 - y) * F.log(1 - p_clipped))


def sigmoid(margin: Column) -> Column:
    """Logistic function ``1 / (1 + exp(-m))``."""
    return 1.0 / (1.0 + F.exp(-margin))


def platt(margin: Column, a: Column, b: Column) -> Column:
    """Platt-scaled probability ``1 / (1 + exp(a m + b))``."""
    return 1.0 / (1.0 + F.exp(a * margin + b))


def coerce_numeric(c: Column) -> Column:
    """A stored number as double: text that does not parse, NaN and
    +/- infinity become null."""
    return finite_or_null(c.try_cast("double"))


def coerce_count(c: Column) -> Column:
    """A stored count as bigint: anything that is not a finite number
    counts as 0."""
    return F.coalesce(coerce_numeric(c).cast("bigint"), F.lit(0).cast("bigint"))


def score_to_probability(
    p_positive: Column | None = None, margin: Column | None = None, label: Column | None = None, eps: float = EPS
) -> Column:
    """The first usable of: the positive-class probability, the sigmoid of a
    margin, the label itself; clipped to ``[eps, 1 - eps]``."""
    options = []
    if p_positive is not None:
        options.append(finite_or_null(p_positive))
    if margin is not None:
        options.append(sigmoid(finite_or_null(margin)))
    if label is not None:
        options.append(label.cast("double"))
    if not options:
        raise ValueError("score_to_probability needs a probability, a margin or a label")
    return clip_probability(F.coalesce(*options))
