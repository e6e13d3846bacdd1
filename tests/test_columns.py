"""Row and column selection: played rows, numbering, rank gaps, splits,
feature picks, and defaults for absent columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mapduel.operators import columns as ops
from mapduel.plans import columns as jobs
from mapduel.plans.contests import build_ml_dataset
from mapduel.plans.features import build_feature_table


def test_played_rows_drops_null_and_false_flags(spark):
    rows = spark.createDataFrame(
        [(1, True, "team1"), (2, False, "team1"), (3, None, "team2"), (4, True, None)],
        "id INT, map_was_played BOOLEAN, map_winner STRING",
    )
    assert sorted(r.id for r in ops.played_rows(rows).collect()) == [1, 4]
    assert [r.id for r in ops.played_rows(rows, winner="map_winner").collect()] == [1]


def test_number_in_group_follows_the_given_order(spark):
    rows = spark.createDataFrame([(7, 30), (7, 10), (7, 20), (8, 5), (8, 5)], "m INT, pos INT")
    got = sorted((r.m, r.pos, r.n) for r in ops.number_in_group(rows, "m", ["pos"], out="n").collect())
    assert got[:3] == [(7, 10, 1), (7, 20, 2), (7, 30, 3)]
    # rows tied on the order still get distinct positions
    assert sorted(n for m, _, n in got if m == 8) == [1, 2]


def test_rank_gap_keeps_nulls(spark):
    rows = spark.createDataFrame([(3, 10), (51, 2), (None, 4)], "team_A_rank INT, team_B_rank INT")
    got = [(r.rank_diff, r.abs_rank_diff) for r in ops.rank_gap(rows).collect()]
    assert got == [(-7, 7), (49, 49), (None, None)]


def test_select_split_by_split_and_map(spark):
    rows = spark.createDataFrame(
        [("train", "Harbor"), ("val", "Harbor"), ("test", "Quarry"), ("val", None), (None, "Harbor")],
        "split_row STRING, map STRING",
    )
    assert ops.select_split(rows, ["val", "test"]).count() == 3
    assert ops.select_split(rows, ["val", "test"], segment="Harbor").count() == 1


def test_feature_columns_by_name_and_kind(spark):
    rows = spark.createDataFrame([(1, "Harbor", 0.5, 3, "x")], "row_id BIGINT, map STRING, a DOUBLE, b INT, c STRING")
    assert ops.feature_columns(rows.schema, ["b", "zz", "a"]) == ["b", "a"]
    assert ops.feature_columns(rows.schema, kind="numeric") == ["row_id", "a", "b"]
    assert ops.feature_columns(rows.schema, kind="string") == ["map", "c"]
    assert ops.feature_columns(rows.schema, ["c", "a"], kind="numeric") == ["a"]
    assert ops.select_features(rows, ["a", "c"], keep=["row_id"]).columns == ["row_id", "a", "c"]
    with pytest.raises(ValueError):
        ops.feature_columns(rows.schema, kind="date")


def test_fill_absent_columns_defaults(spark):
    rows = spark.createDataFrame([(1, 0.2)], "id INT, present DOUBLE")
    base = spark.createDataFrame([("Quarry",), ("Harbor",), ("Harbor",), (None,), (None,), (None,)], "map STRING")
    out = ops.fill_absent_columns(
        rows, numeric=["present", "team_A_rank", "elo_diff"], categorical=["map", "side"], base=base
    ).collect()[0]
    assert out.present == 0.2
    assert out.team_A_rank == 50.0 and out.elo_diff == 0.5
    # nulls are not a value; the most common map wins, and a column the base lacks is Unknown
    assert out.map == "Harbor" and out.side == "Unknown"


def test_most_common_breaks_ties_by_smallest_value(spark):
    base = spark.createDataFrame([("b",), ("a",), ("b",), ("a",)], "v STRING")
    assert ops.most_common(base, "v") == "a"
    assert ops.most_common(base.where("v = 'none'"), "v") is None


def test_fill_absent_columns_job_keeps_every_contest(spark, sf_small):
    contests = build_ml_dataset(spark, sf_small)
    filled = jobs.fill_absent_columns(spark, sf_small)
    assert filled.count() == contests.count()
    absent = [c for c in filled.columns if c not in contests.columns]
    assert absent, "the contest table lacks some scorer features"
    for c in absent:
        values = {r[0] for r in filled.select(c).distinct().collect()}
        assert values <= {0.5, 50.0}
    # features the contests carry keep their values
    present = [c for c in filled.columns[3:] if c in contests.columns]
    assert present
    f, c = filled.alias("f"), contests.alias("c")
    joined = f.join(c, ["match_id", "map_number"])
    for col in present:
        assert joined.where(~F.col(f"f.{col}").eqNullSafe(F.col(f"c.{col}").cast("double"))).count() == 0


def test_select_split_job_is_val_and_test_rows(spark, sf_small):
    ft = build_feature_table(spark, sf_small)
    got = jobs.select_split(spark, sf_small)
    assert got.count() == ft.where(F.col("split_row").isin("val", "test")).count()
    assert {r[0] for r in got.select("split_row").distinct().collect()} <= {"val", "test"}


def test_select_features_job_keeps_only_weighted_inputs(spark, sf_small):
    got = jobs.select_features(spark, sf_small)
    wanted = jobs.model_features(spark.read.parquet(f"{sf_small}/models.parquet"))
    assert got.columns[:2] == ["row_id", "map"]
    assert set(got.columns[2:]) <= set(wanted)
    assert got.count() == spark.read.parquet(f"{sf_small}/inference_rows.parquet").count()
