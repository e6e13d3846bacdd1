"""Profiling jobs over the ML-ready contest table and the raw veto log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapduel.functions.dates import weekday_name, year_month
from mapduel.operators import history, profile
from mapduel.operators.lookup import top_k
from mapduel.operators.metrics import attach_scalar
from mapduel.plans.contests import contest_table
from mapduel.sources.tables import table

KEY = ["match_id", "map_number"]
DENSITY_COLUMNS = ("recent_form_A", "rank_diff")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contest column's type and non-null count, with the row count."""
    return profile.schema_profile(contest_table(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count, null percentage and distinct values per contest column."""
    return profile.missing_profile(contest_table(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Veto-log rows and how many repeat an earlier row exactly."""
    return profile.duplicate_rows(table(spark, data_dir, "map_picks"))


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of broken rules in the contest table."""
    return violations(contest_table(spark, data_dir))


def violations(c: DataFrame) -> DataFrame:
    """``bad_date``, ``bad_label``, ``foreign_winner`` and ``bad_rank`` counts."""
    w = F.col("winner")
    agg = c.agg(
        F.count_if(F.col("date").isNull()).alias("bad_date"),
        F.count_if(~F.coalesce(F.col("winner_is_A").isin(0, 1), F.lit(False))).alias("bad_label"),
        F.count_if(w.isNotNull() & ~w.eqNullSafe(F.col("team_A")) & ~w.eqNullSafe(F.col("team_B"))).alias(
            "foreign_winner"
        ),
        F.count_if(F.coalesce((F.col("team_A_rank") < 1) | (F.col("team_B_rank") < 1), F.lit(False))).alias("bad_rank"),
    )
    rules = ("bad_date", "bad_label", "foreign_winner", "bad_rank")
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules]))
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct matches, teams and maps, first and last date, span."""
    c = contest_table(spark, data_dir)
    base = c.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("match_id").alias("matches"),
        F.count_distinct("map").alias("maps"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    teams = c.select(F.explode(F.array("team_A", "team_B")).alias("t")).agg(F.count_distinct("t").alias("teams"))
    return attach_scalar(base, teams).select(
        "rows",
        "matches",
        "teams",
        "maps",
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("span_days"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share of each label value."""
    c = contest_table(spark, data_dir).where(F.col("winner_is_A").isNotNull())
    counts = c.groupBy(F.col("winner_is_A").alias("label")).agg(F.count(F.lit(1)).alias("count"))
    total = c.agg(F.count(F.lit(1)).alias("__n"))
    return attach_scalar(counts, total).select("label", "count", (F.col("count") / F.col("__n")).alias("share"))


def flag_and_rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and means of the pick flags and rank gaps."""
    c = contest_table(spark, data_dir)
    return c.agg(
        F.sum("picked_by_is_A").cast("bigint").alias("picked_sum"),
        F.avg("picked_by_is_A").alias("picked_mean"),
        F.sum("is_decider").cast("bigint").alias("decider_sum"),
        F.avg("is_decider").alias("decider_mean"),
        F.avg("rank_diff").alias("rank_diff_mean"),
        F.avg("abs_rank_diff").alias("abs_gap_mean"),
        F.max("abs_rank_diff").cast("int").alias("abs_gap_max"),
    )


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, min and max of contests per day over days with contests."""
    per_day = contest_table(spark, data_dir).where(F.col("date").isNotNull()).groupBy("date").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_day.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("n").alias("mean"),
        F.percentile("n", 0.5).alias("median"),
        F.min("n").alias("min"),
        F.max("n").alias("max"),
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contests per calendar month."""
    c = contest_table(spark, data_dir).where(F.col("date").isNotNull())
    return c.groupBy(year_month(F.col("date")).alias("month")).agg(F.count(F.lit(1)).alias("rows"))


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contests and share per weekday."""
    c = contest_table(spark, data_dir).where(F.col("date").isNotNull())
    counts = c.groupBy(weekday_name(F.col("date")).alias("weekday")).agg(F.count(F.lit(1)).alias("rows"))
    total = c.agg(F.count(F.lit(1)).alias("__n"))
    return attach_scalar(counts, total).select("weekday", "rows", (F.col("rows") / F.col("__n")).alias("share"))


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the label mean as a percentage and the labelled count."""
    c = contest_table(spark, data_dir).where(F.col("winner_is_A").isNotNull() & F.col("date").isNotNull())
    return c.groupBy(year_month(F.col("date")).alias("month")).agg(
        (F.lit(100.0) * F.avg("winner_is_A")).alias("label_pct"), F.count(F.lit(1)).alias("n")
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, quartiles and max of every numeric contest column."""
    return profile.numeric_summary(contest_table(spark, data_dir))


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside 1.5 interquartile ranges, per numeric contest column."""
    return profile.iqr_outliers(contest_table(spark, data_dir))


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins per numeric contest column."""
    return profile.histogram(contest_table(spark, data_dir))


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of recent form and rank gap on a 101-point grid."""
    return profile.density_curve(contest_table(spark, data_dir), DENSITY_COLUMNS).select("column", "i", "x", "density")


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contests and share per map and per map position."""
    c = contest_table(spark, data_dir)
    dims = c.select(
        F.inline(
            F.array(
                F.struct(F.lit("map").alias("dimension"), F.col("map").alias("value")),
                F.struct(F.lit("map_number").alias("dimension"), F.col("map_number").cast("string").alias("value")),
            )
        )
    )
    counts = dims.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    total = c.agg(F.count(F.lit(1)).alias("__n"))
    return attach_scalar(counts, total).select("dimension", "value", "count", (F.col("count") / F.col("__n")).alias("share"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric contest columns."""
    return profile.correlation_matrix(contest_table(spark, data_dir))


def strong_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column pairs with |r| above 0.7, strongest first."""
    return profile.strong_correlations(profile.correlation_matrix(contest_table(spark, data_dir)))


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, share and label mean of each split under both split columns."""
    c = contest_table(spark, data_dir)
    long = c.select(
        "winner_is_A",
        F.inline(
            F.array(
                F.struct(F.lit("split_row").alias("scheme"), F.col("split_row").alias("split")),
                F.struct(F.lit("split_match").alias("scheme"), F.col("split_match").alias("split")),
            )
        ),
    )
    counts = long.groupBy("scheme", "split").agg(F.count(F.lit(1)).alias("count"), F.avg("winner_is_A").alias("label_mean"))
    total = c.agg(F.count(F.lit(1)).alias("__n"))
    return attach_scalar(counts, total).select(
        "scheme", "split", "count", (F.col("count") / F.col("__n")).alias("share"), "label_mean"
    )


def completeness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of all cells and non-null shares of text and numeric cells."""
    return profile.completeness_summary(contest_table(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten commonest values of each text column."""
    return profile.top_values(contest_table(spark, data_dir))


def most_active_entities(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """The teams with the most appearances."""
    app = history.appearances(contest_table(spark, data_dir))
    counts = app.groupBy("team").agg(F.count(F.lit(1)).alias("appearances"))
    return top_k(counts, [], [F.col("appearances").desc(), F.col("team").asc()], limit).select("pos", "team", "appearances")


def win_rate_leaderboard(spark: SparkSession, data_dir: str, min_played: int = 10, limit: int = 10) -> DataFrame:
    """The best win rates among teams with at least ten decided maps."""
    app = history.appearances(contest_table(spark, data_dir)).where(F.col("won").isNotNull())
    stats = app.groupBy("team").agg(F.count(F.lit(1)).alias("played"), F.sum("won").cast("bigint").alias("wins"))
    stats = stats.where(F.col("played") >= min_played).withColumn("win_rate", F.col("wins") / F.col("played"))
    order = [F.col("win_rate").desc(), F.col("played").desc(), F.col("team").asc()]
    return top_k(stats, [], order, limit).select("pos", "team", "played", "wins", "win_rate")


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-month, weekday and days since the first contest, per contest."""
    c = contest_table(spark, data_dir)
    first = c.agg(F.min("date").alias("__first"))
    return attach_scalar(c, first).select(
        *KEY,
        year_month(F.col("date")).alias("ym"),
        weekday_name(F.col("date")).alias("weekday"),
        F.datediff(F.col("date"), F.col("__first")).cast("int").alias("day_index"),
    )


def dataset_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, missing values, class balance and monthly target in one report."""
    c = contest_table(spark, data_dir)
    return profile_report(c)


def profile_report(c: DataFrame) -> DataFrame:
    """``(section, item, value)`` rows: shape, per-column nulls, label counts
    and monthly label mean."""
    n_cols = len(c.columns)
    base = c.agg(
        F.count(F.lit(1)).cast("double").alias("__rows"),
        *[F.count_if(F.col(x).isNull()).cast("double").alias(f"__m{i}") for i, x in enumerate(c.columns)],
        F.count_if(F.col("winner_is_A") == 0).cast("double").alias("__c0"),
        F.count_if(F.col("winner_is_A") == 1).cast("double").alias("__c1"),
    )
    def item(section: str, name: str, value) -> F.Column:
        return F.struct(
            F.lit(section).alias("section"), F.lit(name).alias("item"), value.cast("double").alias("value")
        )

    items = [
        item("shape", "rows", F.col("__rows")),
        item("shape", "columns", F.lit(float(n_cols))),
        *[item("missing", x, F.col(f"__m{i}")) for i, x in enumerate(c.columns)],
        item("class_balance", "0", F.col("__c0")),
        item("class_balance", "1", F.col("__c1")),
    ]
    fixed = base.select(F.inline(F.array(*items)))
    monthly = (
        c.where(F.col("winner_is_A").isNotNull() & F.col("date").isNotNull())
        .groupBy(year_month(F.col("date")).alias("item"))
        .agg(F.avg("winner_is_A").alias("value"))
        .select(F.lit("monthly_target").alias("section"), "item", "value")
    )
    return fixed.unionByName(monthly)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts of every veto-log column."""
    return profile.approx_distinct_profile(table(spark, data_dir, "map_picks"))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric contest column."""
    return profile.approx_quantiles(contest_table(spark, data_dir))
