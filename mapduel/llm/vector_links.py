"""Near-duplicate embeddings: all pairs with a cosine at or above a threshold.

Vectors are rotated into the order of their principal components.  The product
of two unit vectors is then accumulated from the dimensions that matter most.
What the remaining dimensions can still add is at most the product of the two
suffix norms, so a pair is given up as soon as it cannot reach the threshold.
No pair above it is lost, and whatever passes is decided on the original
vectors in double precision.

The table is dealt into tiles, and each pair of tiles is one group of work.  A
group returns counts of links and one root per vector, never pairs.  Equal
vectors are compared once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mapduel.llm.components import connected_components
from mapduel.session import materialize

# Vectors in a tile; a group of work compares two tiles.
TILE = 8192
# Rows compared at a time, which bounds the memory of a group.
STRIP = 256
# Vectors that the rotation is fitted on, at most. It only affects speed.
FITTED_ON = 20_000


def rotation(vectors: DataFrame, vector: str) -> np.ndarray:
    """Principal axes as columns, the largest first, from a bounded sample chosen by hash."""
    rows = vectors.select(vector).orderBy(F.xxhash64(vector)).limit(FITTED_ON).toArrow().column(0)
    sizes = {len(v) for v in rows}
    if len(sizes) != 1:
        raise ValueError(f"vectors of one length are needed, found lengths {sorted(sizes)}")
    sample = unit_rows(rows.combine_chunks(), sizes.pop())
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1].copy()


def unit_rows(vectors: pa.ListArray, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    largest = np.abs(values).max(axis=1, keepdims=True)
    values = values / largest  # squares of very large or small components stay finite
    return values / np.linalg.norm(values, axis=1, keepdims=True)


class Forest:
    """Components of a few thousand nodes, each known by its smallest node."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up


def similar(left: np.ndarray, right: np.ndarray, turned_left: np.ndarray, turned_right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows whose cosine is at least ``threshold``."""
    width, slack = left.shape[1], 1e-5
    lead = max(1, width // 4)

    def suffix(x: np.ndarray, start: int) -> np.ndarray:
        return np.sqrt(np.square(x[:, start:]).sum(axis=1))

    # one product for the leading dimensions and the bound of the others
    bounded = [np.column_stack([x[:, :lead], suffix(x, lead)]).astype(np.float32) for x in (turned_left, turned_right)]
    i, j = np.nonzero(bounded[0] @ bounded[1].T >= threshold - slack)
    if len(i) > 0.05 * len(left) * len(right):
        return np.nonzero(left @ right.T >= threshold)
    reached, start = np.einsum("ij,ij->i", turned_left[i, :lead], turned_right[j, :lead]), lead
    while start < width and len(i):
        end = min(width, start + lead)
        reached = reached + np.einsum("ij,ij->i", turned_left[i, start:end], turned_right[j, start:end])
        keep = reached + suffix(turned_left, end)[i] * suffix(turned_right, end)[j] >= threshold - slack
        i, j, reached, start = i[keep], j[keep], reached[keep], end
    exact = np.einsum("ij,ij->i", left[i], right[j]) >= threshold
    return i[exact], j[exact]


def tile_links(rows: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Links between the tiles ``low`` and ``high`` of a group, or within one tile.

    Returns, for each vector with links, the weight of its partners and the
    smallest vector it is connected with inside the group.
    """
    rows = rows.sort_by("node")
    nodes, weights = (rows.column(c).to_numpy() for c in ("node", "weight"))
    unit = unit_rows(rows.column("vector").combine_chunks(), len(axes))
    turned = unit @ axes
    low = rows.column("tile").to_numpy() == rows.column("low").to_numpy()
    inside = bool((rows.column("low").to_numpy() == rows.column("high").to_numpy()).all())
    left, right = np.flatnonzero(low), np.flatnonzero(low if inside else ~low)
    forest, links = Forest(len(nodes)), np.zeros(len(nodes), np.int64)
    for at in range(0, len(left), STRIP):
        strip = left[at : at + STRIP]
        others = right[at:] if inside else right
        i, j = similar(unit[strip], unit[others], turned[strip], turned[others], threshold)
        i, j = strip[i], others[j]
        if inside:
            i, j = i[i < j], j[i < j]
        np.add.at(links, i, weights[j])
        np.add.at(links, j, weights[i])
        forest.link(i, j)
    linked = links > 0
    return pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[forest.root[linked]]})


def link_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", threshold: float = 0.9) -> DataFrame:
    """One row per vector: its links, its component and whether it represents it.

    Two vectors are linked if their cosine is at least ``threshold``.  A
    component is named by its smallest id.  Null and zero vectors and those
    with null or non-finite components have no links and stand alone.  Equal
    vectors are linked with each other.  Other columns are not returned.
    """
    given = F.col(vector).cast("array<double>")
    fit = F.coalesce(
        F.forall(given, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(given, lambda x: x != 0), F.lit(False)
    )
    rows = vectors.select(F.col(vec_id).alias("id"), F.when(fit, F.col(vector)).alias("vector"))
    classes = materialize(
        rows.where("vector IS NOT NULL").groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("weight"))
        .withColumn("node", F.monotonically_increasing_id()),
        "vector-classes",
    )
    count = classes.count()
    alone = rows.where("vector IS NULL").select(
        F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
    )
    if not count:
        return alone
    axes, tiles = rotation(classes, "vector"), math.ceil(count / TILE)
    tile = F.pmod(F.xxhash64("node"), F.lit(tiles)).cast("int")
    dealt = classes.select("node", "weight", "vector", tile.alias("tile")).select(
        "*",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.lit(tiles - 1)), lambda t: F.struct(F.least(t, "tile").alias("low"), F.greatest(t, "tile").alias("high")))
        ).alias("pair"),
    )
    found = materialize(
        dealt.select("node", "weight", "vector", "tile", "pair.*").groupBy("low", "high")
        .applyInArrow(lambda group: tile_links(group, axes, threshold), "node long, links long, root long"),
        "tile-links",
    )
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = materialize(
        classes.join(links, "node", "left").join(components, "node", "left")
        .select("node", "first", "vector", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")),
        "vector-components",
    )
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = rows.where("vector IS NOT NULL").join(named.join(names, "component").select("vector", "n_links", "component_id"), "vector")
    return linked.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")).unionByName(alone)
