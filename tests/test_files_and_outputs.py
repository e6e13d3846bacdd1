"""File formats round trip, and the write-and-report jobs."""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import functions as F

from mapduel.plans import contests, outputs
from mapduel.plans import feed as feed_plans
from mapduel.session import checkpoint_root
from mapduel.sources import files
from mapduel.sources.tables import table


def _path(spark, name):
    return f"{checkpoint_root(spark)}/test-{name}-{uuid.uuid4().hex[:8]}"


def test_csv_round_trip(spark, sf_small):
    c = contests.build_ml_dataset(spark, sf_small)
    p = _path(spark, "csv")
    files.write_table_csv(c, p)
    back = files.read_table_csv(spark, p, c.schema)
    assert back.columns == c.columns
    assert back.subtract(c).count() == 0 and c.subtract(back).count() == 0


def test_match_documents_and_rejects(spark, sf_small, tmp_path):
    feed = table(spark, sf_small, "match_feed").limit(20)
    docs = [json.loads(r.j) for r in feed.select(F.to_json(F.struct(*[c for c in feed.columns if c not in ("fetched_for", "fetched_at")])).alias("j")).collect()]
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "a.json").write_text(json.dumps({"results": docs[:12]}))
    (folder / "b.json").write_text(json.dumps({"results": docs[12:]}))
    # A deliberately broken file, made up for the test.
    (folder / "c.json").write_text('{"results": [{"id": 1, ')
    parsed, bad = files.read_match_documents(spark, str(folder))
    assert parsed.count() == 20
    assert bad.count() == 1
    assert sorted(r.id for r in parsed.select("id").collect()) == sorted(d["id"] for d in docs)


def test_keyed_report_reads_nan_and_empty(spark, tmp_path):
    (tmp_path / "r.json").write_text('{"Harbor": {"threshold": 0.41, "auc": NaN}, "Quarry": {"threshold": 0.5, "auc": 0.6}}')
    (tmp_path / "e.json").write_text("{}")
    rows = {r.key: r for r in files.read_keyed_report(spark, str(tmp_path / "r.json"), "threshold double, auc double").collect()}
    assert rows["Quarry"].auc == 0.6 and rows["Harbor"].auc != rows["Harbor"].auc
    assert files.read_keyed_report(spark, str(tmp_path / "e.json"), "threshold double").count() == 0


def test_keyed_json_report_round_trip(spark):
    df = spark.createDataFrame([("Harbor", 0.4, 3), ("Quarry", 0.5, 1)], "map string, threshold double, fp int")
    p = _path(spark, "report")
    files.write_json_report(df, p, key="map")
    back = files.read_keyed_report(spark, p, "threshold double, fp int")
    assert sorted((r.key, r.threshold, r.fp) for r in back.collect()) == [("Harbor", 0.4, 3), ("Quarry", 0.5, 1)]


def test_ingest_report(spark, sf_small):
    out = _path(spark, "ingest")
    report = outputs.ingest_match_feed(spark, sf_small, out)
    feed = table(spark, sf_small, "match_feed")
    assert report["documents_read"] == feed.count()
    assert report["duplicates_dropped"] == feed.count() - feed.select("id").distinct().count()
    assert report["rows_written"] == feed_plans.ingest_match_feed(spark, sf_small).count()
    assert "month=" in "".join(os.listdir(out))


def test_build_and_parse_reports(spark, sf_small):
    rules = outputs.build_ml_dataset(spark, sf_small, _path(spark, "ml"))
    assert set(rules) == {"bad_date", "bad_label", "foreign_winner", "bad_rank"}
    counts = outputs.parse_snapshot_payloads(spark, sf_small, _path(spark, "polls"), _path(spark, "quarantine"))
    assert counts["parsed"] + counts["rejected"] == table(spark, sf_small, "snapshots").count()


def test_contest_csv_job_equals_contest_table(spark, sf_small):
    from mapduel.plans import exchange

    back = exchange.write_table_csv(spark, sf_small)
    c = contests.build_ml_dataset(spark, sf_small)
    assert back.schema == c.schema
    assert back.subtract(c).count() == 0 and c.subtract(back).count() == 0


def test_prediction_csv_job_infers_types(spark, sf_small):
    from mapduel.plans import exchange

    back = exchange.read_table_csv(spark, sf_small)
    pred = table(spark, sf_small, "predictions")
    types = dict(back.dtypes)
    assert back.columns == pred.columns and back.count() == pred.count()
    assert types["pred_prob_A"] == "double" and types["match_id"] in ("int", "bigint")
    finite = F.col("pred_prob_A").isNotNull() & ~F.isnan("pred_prob_A")
    got = back.where(finite).select("match_id", "map_number", "model", "pred_prob_A")
    want = pred.where(finite).select("match_id", "map_number", "model", "pred_prob_A")
    assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0


def test_threshold_report_job_equals_tuning(spark, sf_small):
    from mapduel.plans import evaluation, exchange

    back = {r.key: r for r in exchange.write_json_report(spark, sf_small).collect()}
    want = evaluation.threshold_tuning(spark, sf_small).collect()
    assert len(back) == len(want)
    for r in want:
        got = back[f"{r.model}/{r.map or ''}"]
        assert (got.tn, got.fp, got.fn, got.tp) == (r.tn, r.fp, r.fn, r.tp)
        assert got.threshold == r.threshold or (got.threshold != got.threshold and r.threshold != r.threshold)


def test_assembled_inputs_are_numerics_then_indicators(spark, sf_small):
    from mapduel.plans import training

    rows = training.assemble_features(spark, sf_small).orderBy("position").collect()
    kinds = [r.kind for r in rows]
    assert [r.position for r in rows] == list(range(len(rows)))
    assert kinds == sorted(kinds, key=lambda k: k != "numeric")
    assert all(r.feature.startswith("map=") or r.kind == "numeric" for r in rows)


def test_saved_unit_scores_like_the_fitted_model_and_refuses_other_features(spark, sf_small):
    import pytest

    from mapduel.operators import training as ops
    from mapduel.plans import training
    from mapduel.plans.features import build_feature_table

    scored = training.persist_pipeline(spark, sf_small)
    assert scored.where(F.col("p").isNull() | (F.col("p") < 0) | (F.col("p") > 1)).count() == 0
    ft = build_feature_table(spark, sf_small)
    assert scored.count() == ft.where(F.col("split_row").isin("val", "test")).count()
    train = ft.where(F.col("split_row") == "train")
    pre = ops.Preprocessor.fit(train)
    model = ops.fit_pipeline(train, pre, ops.family_estimators()["logistic"])
    path = _path(spark, "unit")
    ops.save_unit(spark, model, pre, path)
    with pytest.raises(ValueError):
        ops.score_unit(spark, path, ft.drop("rank_diff"))
