"""Hard negatives for training with contrastive losses: near misses of other labels.

For each anchor the best rows of its own label are its positives.  Rows of other
labels that score almost as well, but not as well as the positive, are its hard
negatives.  Scores are inner products of whole numbers and exact.

The products use a residue number system: vectors are reduced modulo a few
small primes, so that every sum of a float32 matrix product is a whole number
that float32 holds exactly, and the scores are put together from their
residues.  Matrix products stay in the fastest form that the hardware has, and
ties are true ties on every machine.

Anchors and rows are dealt into blocks, and each pair of blocks is one group of
work that returns a few rows per anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mapduel.session import materialize

# Rows and anchors in a block at most.
BLOCK = 32_768
# Scores held at a time by a group, which bounds its memory.
SCORES = 2**21
# Components whose products are summed before they are reduced again.
SPAN = 4096
EXACT_IN_FLOAT32 = 2**24


def moduli(width: int, bound: int) -> list[int]:
    """Primes whose residues tell scores from ``-bound`` to ``bound`` apart, the largest first.

    Half of a prime, squared and summed over ``width`` components, stays exact in float32.
    """
    half = math.isqrt(EXACT_IN_FLOAT32 // min(max(width, 1), SPAN))
    found, product = [], 1
    for p in range(2 * half + 1, 2, -1):
        if product > 2 * bound:
            break
        if all(p % q for q in range(2, math.isqrt(p) + 1)):
            found.append(p)
            product *= p
    if not 2 * bound < product < 2**63:
        raise ValueError(f"scores up to {bound} are too large to be put together in 64 bits")
    return found


def residues(values: np.ndarray, prime: int) -> np.ndarray:
    """``values`` modulo ``prime``, nearest to zero, as float32."""
    rest = np.fmod(values, prime)
    half = prime // 2
    return (rest - prime * (rest > half) + prime * (rest < -half)).astype(np.float32)


def exact_products(left: list[np.ndarray], right: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows as 64-bit integers, from the residues of both sides."""
    scores, modulus = np.zeros((len(left[0]), len(right[0])), np.int64), 1
    for a, b, p in zip(left, right, primes):
        rest = sum((a[:, at : at + SPAN] @ b[:, at : at + SPAN].T).astype(np.int64) % p for at in range(0, a.shape[1], SPAN))
        # the digit of this prime in the mixed-radix form of the score
        scores += modulus * ((rest - scores) % p * pow(modulus, -1, p) % p)
        modulus *= p
    return scores - modulus * (scores > modulus // 2)


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of ``width`` numbers; shorter vectors end in zeros."""
    column = vectors.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width))
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return rows


def score_strips(anchors: pa.Table, rows: pa.Table, width: int, primes: list[int]):
    """Per anchor: its place in ``anchors`` and its score with every row."""
    left, right = ([residues(m, p) for p in primes] for m in (matrix(anchors["vector"], width), matrix(rows["vector"], width)))
    step = max(1, SCORES // max(1, len(rows)))
    for at in range(0, len(anchors), step):
        yield from enumerate(exact_products([x[at : at + step] for x in left], right, primes), at)


def best_of_label(anchors: pa.Table, rows: pa.Table, width: int, primes: list[int], count: int) -> pa.Table:
    """The ``count`` best other rows of a block for each anchor; all are of one label."""
    rows = rows.sort_by("id")
    ids, found = rows["id"].to_numpy(), []
    names = anchors["id"].to_numpy()
    for i, scores in score_strips(anchors, rows, width, primes):
        order = np.argsort(-scores, kind="stable")[: count + 1]
        order = order[ids[order] != names[i]][:count]
        found.append((np.full(len(order), names[i]), ids[order], scores[order]))
    return columns(found, ("anchor_id", "positive_id", "positive_score"))


def near_misses(anchors: pa.Table, rows: pa.Table, width: int, primes: list[int], count: int, percent: tuple[int, int]) -> pa.Table:
    """The ``count`` best rows of other labels within the window of each positive of each anchor."""
    rows = rows.sort_by("id")
    ids, found = rows["id"].to_numpy(), []
    # one code per label, the rows' first
    labels = pa.concat_tables([rows.select(["label"]), anchors.select(["label"])])["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    labels, own = labels[: len(rows)], labels[len(rows) :]
    names, positives = anchors["id"].to_pylist(), anchors["positives"].to_pylist()
    for i, scores in score_strips(anchors, rows, width, primes):
        windows = [(p["positive_id"], p["positive_score"], -(-percent[0] * p["positive_score"] // 100), percent[1] * p["positive_score"] // 100) for p in positives[i]]
        fits = np.flatnonzero((labels != own[i]) & (scores >= min(w[2] for w in windows)) & (scores <= max(w[3] for w in windows)))
        order = fits[np.argsort(-scores[fits], kind="stable")]
        falling = -scores[order]
        for positive, reached, low, high in windows:
            first, last = np.searchsorted(falling, -high, "left"), np.searchsorted(falling, -low, "right")
            chosen = order[first : min(last, first + count)]
            n = len(chosen)
            found.append((np.full(n, names[i]), np.full(n, positive), np.full(n, reached), ids[chosen], scores[chosen]))
    return columns(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))


def columns(parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.Table:
    return pa.table({n: np.concatenate([p[k] for p in parts] or [[]]).astype(np.int64) for k, n in enumerate(names)})


def in_blocks(anchors: DataFrame, rows: DataFrame, keys: list[str]):
    """Each block of anchors with each block of rows that has the same ``keys``.

    Both sides name the number of ``row_blocks`` and ``anchor_blocks``.
    """
    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.col(f"{own}_blocks"))
        return side.select("*", block.alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other))

    # new column identities tell the two sides of one table apart
    left, right = dealt(anchors.toDF(*anchors.columns), "anchor", "row"), dealt(rows, "row", "anchor")
    return left.groupBy(*keys, "row", "anchor").cogroup(right.groupBy(*keys, "row", "anchor"))


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column, vec_id: str = "vec_id", label: str = "label", vector: str = "embedding",
    scale: int = 256, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components are multiplied by ``scale`` and rounded down.  Rows for which
    ``anchor`` holds are anchors.  Each has up to ``positives`` positives: the
    other rows of its label with the highest score.  For each of them, the first
    ``negatives`` rows of other labels follow whose score is between ``percent``
    hundredths of the positive's.  Ties go to the smaller id.

    Rows with a null id or label, a null vector, or null or non-finite
    components take no part.  Rows that share an id count as one, the smallest
    by label and vector.  Shorter vectors count as ending in zeros.  Anchors
    without positives and positives without negatives have no rows.  Scores that
    may pass 2**48 are refused with a ``ValueError``.
    """
    given = F.col(vector).cast("array<double>")
    fit = F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(given, lambda x: F.floor(x * scale).cast("double"))
    rows = materialize(
        vectors.where(fit & F.col(vec_id).isNotNull() & F.col(label).isNotNull())
        .select(F.col(vec_id).cast("long").alias("id"), F.struct(F.col(label).alias("label"), whole.alias("vector"), F.coalesce(anchor, F.lit(False)).alias("anchor")).alias("row"))
        .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"),
        "whole-vectors",
    )
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width"), F.max(squares).alias("most")).first()
    # Two vectors score at most the larger square; the sum above may have been rounded.
    width, primes = size["width"] or 0, moduli(size["width"] or 0, int((size["most"] or 0) * 1.001) + 1)
    # A block is smaller where the table would not occupy every core.
    block = max(1, min(BLOCK, math.ceil(size["rows"] / rows.sparkSession.sparkContext.defaultParallelism)))

    def blocks(n: Column) -> Column:
        return F.greatest(F.ceil(n / block), F.lit(1)).cast("long")

    sizes = materialize(rows.groupBy("label").agg(blocks(F.count("*")).alias("row_blocks"), blocks(F.count_if("anchor")).alias("anchor_blocks")), "label-sizes")
    labelled = rows.join(sizes, "label")
    best = in_blocks(labelled.where("anchor").drop("anchor"), labelled.drop("anchor"), ["label"]).applyInArrow(
        lambda a, r: best_of_label(a, r, width, primes, positives), "anchor_id long, positive_id long, positive_score long"
    )
    ranked = best.withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")))
    chosen = ranked.where(F.col("place") <= positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    spread = rows.select("*", blocks(F.lit(size["rows"])).alias("row_blocks"), blocks(F.lit(size["anchors"])).alias("anchor_blocks"))
    anchors = spread.where("anchor").drop("anchor").join(chosen.withColumnRenamed("anchor_id", "id"), "id")
    found = in_blocks(anchors, spread.drop("anchor"), []).applyInArrow(
        lambda a, r: near_misses(a, r, width, primes, negatives, percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
