"""Exact split sizes, stable membership and folds that keep matches whole."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from mapduel.operators import splits
from tests.helpers import contests


def _rows(n, per_match=1):
    return [(1000 + i // per_match, f"2025-05-{1 + (i * 7) % 28:02d}", 1 + i % per_match, "m1", "A", "B", i % 2) for i in range(n)]


def test_time_split_sizes(spark):
    c = contests(spark, _rows(90)).drop("split_row")
    counts = Counter(r.split_row for r in splits.split_rows_by_time(c).collect())
    assert counts == {"train": 62, "val": 14, "test": 14}
    c = contests(spark, _rows(2412)).drop("split_row")
    counts = Counter(r.split_row for r in splits.split_rows_by_time(c).collect())
    assert counts == {"train": 1688, "val": 362, "test": 362}


def test_time_split_follows_order(spark):
    c = contests(spark, _rows(90)).drop("split_row")
    rows = sorted(splits.split_rows_by_time(c).collect(), key=lambda r: (r.date, r.match_id, r.map_number))
    labels = [r.split_row for r in rows]
    assert labels == ["train"] * 62 + ["val"] * 14 + ["test"] * 14


def test_time_splits_leave_rows_in_their_tasks(spark):
    c = contests(spark, _rows(300, per_match=3)).drop("split_row").repartition(4)
    schema = "match_id long, date date, map string, map_number int, team_A string, team_B string, winner_is_A int, task int"
    c = spark.createDataFrame(c.withColumn("task", F.spark_partition_id()).rdd, schema)
    now = F.spark_partition_id().alias("now")
    assert all(r.now == r.task for r in splits.split_rows_by_time(c).select("split_row", "task", now).collect())
    matches = splits.split_groups_by_time(c, first_date="date")
    assert all(r.now == r.task for r in matches.select("split_match", "task", now).collect())


def test_random_split_exact_and_stable(spark):
    c = contests(spark, _rows(300, per_match=3))
    a = {(r.match_id, r.map_number): r.split for r in splits.split_rows_random(c).collect()}
    b = {(r.match_id, r.map_number): r.split for r in splits.split_rows_random(c.repartition(7)).collect()}
    assert a == b
    assert Counter(a.values()) == {"train": 210, "val": 45, "test": 45}


def test_group_splits_never_divide_a_match(spark):
    c = contests(spark, _rows(300, per_match=3))
    for df, col in ((splits.split_groups_random(c), "split"), (splits.split_groups_by_time(c.drop("split_row")), "split_match")):
        per_match = {}
        for r in df.collect():
            per_match.setdefault(r.match_id, set()).add(r[col])
        assert all(len(v) == 1 for v in per_match.values())
    assert Counter(r.split for r in splits.split_groups_random(c).select("match_id", "split").distinct().collect()) == {
        "train": 70,
        "val": 15,
        "test": 15,
    }


def test_folds(spark):
    c = contests(spark, _rows(300, per_match=3))
    g = splits.group_folds(c).collect()
    per_match = {}
    for r in g:
        per_match.setdefault(r.match_id, set()).add(r.fold)
    assert all(len(v) == 1 for v in per_match.values())
    assert sorted(Counter(r.fold for r in g).values()) == [99, 99, 102]
    s = splits.stratified_folds(c).collect()
    by = Counter((r.fold, r.winner_is_A) for r in s)
    assert max(by.values()) - min(by.values()) <= 1


def test_stratified_split_shares(spark):
    c = contests(spark, _rows(500))
    out = Counter((r.winner_is_A, r.split) for r in splits.split_stratified(c).collect())
    assert out[(0, "test")] == 50 and out[(1, "test")] == 50
    assert out[(0, "val")] == 40 and out[(1, "val")] == 40
    assert splits.split_stratified(c.withColumn("winner_is_A", F.lit(None).cast("int"))).count() == 0
