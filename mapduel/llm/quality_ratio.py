"""Quality rules: repetition limits and a likelihood ratio against trusted texts.

Every text is cut into lower-cased words and runs of punctuation.  Single
tokens and neighbouring pairs are hashed into a fixed number of buckets.  Two
multinomials over the buckets are counted: one over trusted texts, one over
the whole corpus.  A text's score is the mean log ratio of the two over its
n-grams, so long and short texts compare, and every text is kept or dropped by
the same threshold.  A few insults vanish in the mean of a long text, so the
lowest-scoring run of tokens is judged as well.  Everything runs as column
expressions; no row leaves its partition for scoring.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapduel.llm.expressions import SPACES, let, words_of

# Half for tokens, half for pairs: enough that a telling word seldom shares its
# bucket with a common n-gram. The table of ratios takes 4 bytes for each.
BUCKETS = 2**20
# A word or a run of punctuation.
TOKEN = r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]++"
# Added to the count a bucket has and to the count it is expected to have, so
# that rare n-grams say nothing.
PSEUDO_COUNT = 5.0
# Mean log ratio per n-gram below which a text is dropped.
THRESHOLD = -0.25
# Neighbouring tokens judged together, and the mean log ratio per token below
# which they have the text dropped. About one in a hundred good texts is lost.
WINDOW = 20
WINDOW_THRESHOLD = -0.17
# Trusted documents that the target multinomial is counted over, at most.
TRUSTED_DOCUMENTS = 20_000
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def ngram_buckets(text: Column) -> Column:
    """Buckets of every token, then of every pair of neighbouring tokens."""
    half = BUCKETS // 2
    return let(
        F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0)),
        lambda tokens: F.concat(
            F.transform(tokens, lambda t: F.pmod(F.hash(t), F.lit(half))),
            F.transform(tokens, lambda t, i: half + F.pmod(F.hash(t, F.get(tokens, i + 1)), F.lit(half))),
        ),
    )


def log_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row with an array: the log ratio of each bucket, trusted against all.

    ``trusted`` holds ids; at most ``TRUSTED_DOCUMENTS`` of them are used,
    chosen by a hash of the id.  Counts of the corpus cover every document.
    """
    chosen = (
        trusted.select(F.col(doc_id).alias("_trusted")).where(F.col("_trusted").isNotNull()).distinct()
        .orderBy(F.xxhash64("_trusted"), "_trusted").limit(TRUSTED_DOCUMENTS)
    )
    counts = (
        docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
        .join(F.broadcast(chosen), F.col("_id") == F.col("_trusted"), "left")
        .select(F.col("_trusted").isNotNull().cast("long").alias("t"), F.explode(ngram_buckets(F.col("_text"))).alias("b"))
        .groupBy("b").agg(F.count("*").alias("n"), F.sum("t").alias("t"))
    )
    empty = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("b"), F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("t"))
    rows = counts.unionByName(empty).groupBy("b").agg(F.sum("n").alias("n"), F.sum("t").alias("t"))
    total = F.aggregate("rows", F.lit(0.0), lambda a, r: a + r["n"])
    target = F.aggregate("rows", F.lit(0.0), lambda a, r: a + r["t"])
    return (
        rows.agg(F.sort_array(F.collect_list(F.struct("b", "n", "t"))).alias("rows"))
        .select("rows", F.when(total > 0, target / total).otherwise(0.0).alias("share"))
        .select(
            let(
                F.col("share"),
                lambda share: F.transform("rows", lambda r: F.log((r["t"] + PSEUDO_COUNT) / (r["n"] * share + PSEUDO_COUNT)).cast("float")),
            ).alias("ratios")
        )
    )


def lowest_window(ratios: Column) -> Column:
    """Lowest mean of ``WINDOW`` neighbouring ratios in the first half of an array, which is that of the tokens.

    Places that a shorter text lacks count as 0.
    """

    def step(state: Column, i: Column) -> Column:
        return F.struct(
            (state["sum"] + F.get(ratios, i) - F.coalesce(F.get(ratios, i - WINDOW), F.lit(0.0))).alias("sum"),
            F.least(state["least"], F.when(i >= WINDOW, state["sum"])).alias("least"),
        )

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("double").alias("least"))
    places = F.sequence(F.lit(0), (F.size(ratios) / 2).cast("int") - 1)
    return F.aggregate(places, start, step, lambda state: F.least(state["least"], state["sum"]) / WINDOW)


def repeated_words(words: Column, width: int = 5) -> Column:
    """Words that lie in a ``width``-word window found at least twice in the text."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            placed,
            lambda s: F.filter(
                s, lambda e, j: F.coalesce(e["h"] == F.get(s, j - 1)["h"], F.lit(False)) | F.coalesce(e["h"] == F.get(s, j + 1)["h"], F.lit(False))
            ),
        )
        starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
        return let(
            starts,
            lambda p: F.aggregate(
                F.transform(p, lambda at, j: F.least(F.lit(width), F.coalesce(F.get(p, j + 1) - at, F.lit(width)))), F.lit(0), lambda a, x: a + x
            ),
        )

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))
    return F.when(F.size(words) <= width, F.lit(0)).otherwise(
        let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))
    )


def with_quality(docs: DataFrame, ratios: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with the struct column ``quality``: measures, score and verdict.

    ``ratios`` is the one-row result of ``log_ratios``.  A null, empty or blank
    text has no words and is not kept.  A text whose n-grams say nothing
    scores 0.  Equal texts get equal results.  A column already named
    ``quality`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    table = F.col("_ratios")
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    # The table is named once: named twice, it would be copied into every row.
    scores = let(
        F.transform(ngram_buckets(F.col(text)), lambda g: F.coalesce(F.get(table, g).cast("double"), F.lit(0.0))),
        lambda found: F.when(F.size(found) == 0, F.struct(F.lit(0.0).alias("mean"), F.lit(0.0).alias("lowest"))).otherwise(
            F.struct((F.aggregate(found, F.lit(0.0), lambda a, x: a + x) / F.size(found)).alias("mean"), lowest_window(found).alias("lowest"))
        ),
    )
    measured = let(
        words_of(F.col(text)),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )
    raw = F.struct(
        measured.alias("words"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        scores.alias("scores"),
    )

    def judged(q: Column) -> Column:
        n, repeated = q["words"]["n_words"], q["words"]["n_repeat_words"]
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)
        return F.struct(
            n.alias("n_words"), q["words"]["word_chars"].alias("word_chars"), q["n_symbols"].alias("n_symbols"), q["n_dup_lines"].alias("n_dup_lines"),
            repeated.alias("n_repeat_words"), failed.alias("base_failed"), (~failed & (q["scores"]["mean"] >= threshold) & (q["scores"]["lowest"] >= WINDOW_THRESHOLD)).alias("kept"), q["scores"]["mean"].alias("score"),
        )

    # A subquery may not stand inside an array function, so it becomes a column
    # first. The measures are taken once, also where a filter asks for the verdict.
    return docs.withColumn("_ratios", ratios.select("ratios").scalar()).withColumn("quality", let(raw, judged)).drop("_ratios")


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of documents labelled good and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: word and line measures, the repetition rule and the verdict."""
    docs = docs.select("doc_id", "text")
    return with_quality(docs, log_ratios(docs, trusted_ids(labels))).select("doc_id", "quality.*")
