"""Groups of documents whose word shingles overlap: an exact Jaccard self-join.

Each document becomes a set of hashed shingles, ordered so that shingles known
to be frequent come last.  Two sets of the wanted similarity share a shingle
within their first few, and the longer these prefixes are, the more shingles
they share there.  Every document chooses its own prefix length by what its
candidates are estimated to cost: a prefix of level k needs k shared shingles
before a pair is verified, and two documents of different levels need as many
as the lower one.

Equal sets are one class from the start.  Classes that agree in a min-hash
band are first compared with one leader per band.  After that only classes in
different components have to be compared, so a group of thousands of near
copies does not produce all its pairs, and no link between components is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mapduel.llm.components import connected_components
from mapduel.llm.expressions import row_key
from mapduel.session import materialize

LEVELS = 4
# Frequent shingles that are known when prefixes are ordered. More make fewer
# candidates; the links found are the same for any number.
FREQUENT = 200_000
FREQUENT_IN_BATCH = 4
BANDS = 4
FACTOR = np.uint64(0x9E3779B97F4A7C15)
PERMUTATIONS = np.array([(2 * i + 1) * 0xBF58476D1CE4E5B9 % 2**64 | 1 for i in range(1, 2 * BANDS + 1)], np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``width`` words.

    ASCII letters are lower-cased, words end at ASCII white space.  A text of
    fewer words is one shingle, a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - width + 1
    joined = hashes[:count].copy()
    for k in range(1, width):
        joined = (joined ^ (joined >> np.uint64(29))) * FACTOR + hashes[k : k + count]
    return np.unique(joined ^ (joined >> np.uint64(32)))


def frequent_shingles(docs: DataFrame, text: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted, and in how many documents they were seen."""

    def counted(batches):
        for batch in batches:
            sets = [shingle_set(t.as_py(), width) for t in batch.column(0)]
            found, times = np.unique(np.concatenate(sets or [np.array([], np.uint64)]), return_counts=True)
            often = times >= FREQUENT_IN_BATCH
            yield pa.record_batch({"shingle": found[often].view(np.int64), "times": times[often].astype(np.int64)})

    top = (
        docs.select(text).mapInArrow(counted, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
        .orderBy(F.desc("times"), "shingle").limit(FREQUENT).toArrow()
    )
    shingles, times = (top.column(c).to_numpy() for c in ("shingle", "times"))
    order = np.argsort(shingles.view(np.uint64))
    return shingles.view(np.uint64)[order], times[order]


def prefix_of(shingles: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], percent: int) -> tuple[int, np.ndarray, dict, float]:
    """Level and prefix of one set, by the lowest estimated cost of its candidates.

    Also where the prefix ends in the order that all sets share, and the share
    of shingles that are frequent: among near copies, the text that the others
    were made from has the highest.
    """
    known, times = frequent
    seen = np.zeros(len(shingles), np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, shingles), len(known) - 1)
        hit = known[at] == shingles
        seen[hit] = times[at[hit]]
    order = np.lexsort((shingles, seen))
    needed = -(-percent * len(shingles) // 100)
    postings = np.cumsum(1 + seen[order])
    levels = range(1, min(LEVELS, needed) + 1)
    # Reading the postings, and verifying at most a k-th of them as candidates.
    cost = [postings[len(shingles) - needed + k - 1] * (1 + len(shingles) / k) for k in levels]
    level = int(np.argmin(cost)) + 1
    prefix = order[: len(shingles) - needed + level]
    # the top bit is turned so that signed numbers keep the order of unsigned ones
    end = {"seen": int(seen[prefix[-1]]), "token": int(shingles[prefix[-1]]) - 2**63}
    return level, shingles[prefix], end, float((seen > 0).mean())


def shingle_profiles(docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """Per row: set size, class of equal sets, prefix, level and min-hash bands."""
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs, text, width))
    shape = "n long, class long, level int, typical double, prefix array<long>, prefix_end struct<seen: long, token: long>, bands array<long>"

    @F.arrow_udf(shape)
    def profile(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            found = shingle_set(t.as_py(), width)
            if not len(found):
                rows.append({"n": 0, "class": None, "level": 0, "typical": 0.0, "prefix": [], "prefix_end": None, "bands": []})
                continue
            level, prefix, end, typical = prefix_of(found, frequent.value, percent)
            least = np.array([(found * p).min() for p in PERMUTATIONS])
            bands = least[::2] * FACTOR + least[1::2] + np.arange(BANDS, dtype=np.uint64)
            name = np.array([xxhash.xxh3_64_intdigest(found.tobytes())], np.uint64).view(np.int64)[0]
            rows.append({"n": len(found), "class": int(name), "level": level, "typical": typical, "prefix": prefix.view(np.int64), "prefix_end": end, "bands": bands.view(np.int64)})
        long = pa.int64()
        return pa.array(rows, pa.struct([("n", long), ("class", long), ("level", pa.int32()), ("typical", pa.float64()), ("prefix", pa.list_(long)), ("prefix_end", pa.struct([("seen", long), ("token", long)])), ("bands", pa.list_(long))]))

    return docs.select(F.col(doc_id).alias("id"), row_key(doc_id, text).alias("row"), profile(text).alias("p")).select("id", "row", "p.*")


def verified_links(pairs: DataFrame, classes: DataFrame, docs: DataFrame, doc_id: str, text: str, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of classes whose sets have the wanted similarity."""

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), width).view(np.int64) for t in texts], pa.list_(pa.int64()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", F.col("first.row").alias("row")), "class")
    sets = materialize(
        docs.select(row_key(doc_id, text).alias("row"), text).join(wanted, "row")
        .select("class", shingles(text).alias("set")).dropDuplicates(["class"]),
        "shingle-sets",
    )
    both = pairs.join(sets.select(F.col("class").alias("a"), F.col("set").alias("x")), "a").join(sets.select(F.col("class").alias("b"), F.col("set").alias("y")), "b")
    shared = both.select("a", "b", (F.size("x") + F.size("y")).alias("total"), F.size(F.array_intersect("x", "y")).alias("shared"))
    return shared.where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def leader_pairs(classes: DataFrame) -> DataFrame:
    """Each class with the most typical class that shares one of its bands."""
    banded = classes.select("class", "typical", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.max_by("class", F.struct("typical", "class")).alias("b"), F.count("*").alias("n")).where("n > 1").select("band", "b")
    return banded.join(leaders, "band").where("class <> b").select(F.col("class").alias("a"), "b").distinct()


def prefix_pairs(classes: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs of classes in different components that share enough of their prefixes.

    Whatever two sets share up to the end of the prefix that ends first lies in
    both prefixes.  Shingles there that no other component's prefix has cannot be
    shared, so that class's others bound what the two may share.  That rules out
    pairs of near copies whose own edits keep them apart.
    """
    placed = classes.join(components, F.col("class") == F.col("node"), "left").select(
        "class", "n", "level", "prefix", "prefix_end", F.coalesce("component", "class").alias("component")
    )
    tokens = placed.select("component", F.explode("prefix").alias("token"))
    contested = tokens.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("token")
    postings = placed.select("class", "n", "level", "prefix_end", "component", F.size("prefix").alias("width"), F.explode("prefix").alias("token")).join(contested, "token")
    most = F.col("n") - F.col("width") + F.count("*").over(Window.partitionBy("class"))
    shared = materialize(postings.withColumn("most", most).drop("width"), "postings")
    # The largest component of a posting list is only compared with the others.
    largest = (
        shared.groupBy("token", "component").agg(F.count("*").alias("members"))
        .groupBy("token").agg(F.max_by("component", F.struct("members", "component")).alias("main"))
    )
    left = shared.join(largest, "token").where("component <> main").alias("l")
    pairs = left.join(shared.alias("r"), "token").where(
        (F.col("l.component") != F.col("r.component"))
        & ((F.col("r.component") == F.col("l.main")) | (F.col("l.class") < F.col("r.class")))
        & (100 * F.least("l.n", "r.n") >= percent * F.greatest("l.n", "r.n"))
        & ((100 + percent) * F.when(F.col("l.prefix_end") <= F.col("r.prefix_end"), F.col("l.most")).otherwise(F.col("r.most")) >= percent * (F.col("l.n") + F.col("r.n")))
    )
    return (
        pairs.select(F.least("l.class", "r.class").alias("a"), F.greatest("l.class", "r.class").alias("b"), F.least("l.level", "r.level").alias("needed"))
        .groupBy("a", "b").agg(F.count("*").alias("found"), F.min("needed").alias("needed"))
        .where("found >= needed").select("a", "b")
    )


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id, row, n_shingles, component_id, kept``.

    Documents are linked if their shingles of ``width`` words have a Jaccard
    similarity of at least ``percent`` hundredths.  ``component_id`` is the
    smallest id that links lead to, and ``kept`` marks one row of each
    component, that id's.  ``row`` is the content key of the row
    (``row_key`` of id and text); repeated rows share it and the mark.  Null,
    empty and blank texts have no shingles and stand alone.
    """
    docs = docs.select(doc_id, text)
    profiles = materialize(shingle_profiles(docs, doc_id, text, width, percent), "shingle-profiles")
    classes = materialize(
        profiles.where("n > 0").groupBy("class").agg(
            F.min(F.struct("id", "row")).alias("first"), *(F.first(c).alias(c) for c in ("n", "level", "typical", "prefix", "prefix_end", "bands"))
        ),
        "shingle-classes",
    )
    near = materialize(verified_links(materialize(leader_pairs(classes), "leader-pairs"), classes, docs, doc_id, text, width, percent), "shingle-links")
    candidates = materialize(prefix_pairs(classes, connected_components(near), percent), "prefix-pairs")
    rest = verified_links(candidates, classes, docs, doc_id, text, width, percent)
    components = connected_components(near.unionByName(rest))
    named = materialize(
        classes.select("class", "first").join(components, F.col("class") == F.col("node"), "left").select("class", "first", F.coalesce("component", "class").alias("component")),
        "shingle-components",
    )
    names = named.groupBy("component").agg(F.min("first").alias("chosen"))
    chosen = named.join(names, "component").select("class", "chosen")
    own = F.struct("id", "row")
    return profiles.join(chosen, "class", "left").select(
        "id", "row", F.col("n").alias("n_shingles"),
        F.when(F.col("chosen").isNull(), F.col("id")).otherwise(F.col("chosen.id")).alias("component_id"),
        F.when(F.col("chosen").isNull(), True).otherwise(own.eqNullSafe(F.col("chosen"))).alias("kept"),
    )
