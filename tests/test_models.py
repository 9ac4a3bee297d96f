"""Risk models: exact split sizes, reload stability, Shapley values, surrogates and request answers."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from roadrisk.operators import features as FE
from roadrisk.plans import models as jobs
from roadrisk.schema import FLAGS, TREE_FEATURES


@pytest.fixture(scope="module")
def small_model(spark, sf001):
    # The jobs that apply the saved model of this data folder find it here.
    home = jobs.model_home(spark, sf001)
    result = jobs.run_train_risk_model(spark, jobs._examples(spark, sf001), home, n_trees=30).collect()[0]
    return home, result


def test_training_split_and_quality(spark, sf001, small_model):
    home, result = small_model
    n = FE.tree_features(jobs._examples(spark, sf001)).count()
    assert result["n_train"] + result["n_test"] == n
    assert result["n_test"] == math.ceil(n / 10)
    assert result["accuracy"] >= 0.55 and result["log_loss"] < 0.693
    meta = jobs.load_meta(spark, home)
    assert meta["features"] == TREE_FEATURES and len(meta["vocabulary"]) == 25


def brute_force_values(nodes: dict, row: list[float]) -> list[float]:
    """Shapley values of one row by trying every set of known features; unknown ones follow the training shares."""
    used = sorted({n.feature for n in nodes.values() if n.leftChild >= 0})

    def value(known: set[int], tree: int, at: int = 0) -> float:
        node = nodes[tree, at]
        if node.leftChild < 0:
            return node.value
        if node.feature in known:
            return value(known, tree, node.leftChild if row[node.feature] <= node.threshold else node.rightChild)
        below = (node.leftChild, node.rightChild)
        return sum(nodes[tree, b].n_rows * value(known, tree, b) for b in below) / node.n_rows

    trees_of = sorted({tree for tree, _ in nodes})
    total = {known: sum(value(set(known), t) for t in trees_of) for k in range(len(used) + 1) for known in combinations(used, k)}
    found = [0.0] * len(row)
    for f in used:
        for known, before in total.items():
            if f not in known:
                weight = 1 / (len(used) * math.comb(len(used) - 1, len(known)))
                found[f] += weight * (total[tuple(sorted((*known, f)))] - before)
    return found


def test_curve_matches_final_loss(spark, small_model):
    home, result = small_model
    model = PipelineModel.load(f"{home}/model")
    split = spark.read.parquet(f"{home}/split").withColumn("label", F.col("label").cast("double"))
    valid = model.stages[-1].evaluateEachIteration(model.stages[0].transform(split.where("split = 'test'")))
    assert valid[-1] / 2 == pytest.approx(result["log_loss"], rel=1e-6)


def test_curve_job_lists_every_round(spark, sf001, small_model):
    _, result = small_model
    curve = jobs.boosting_curve(spark, sf001).orderBy("iteration").collect()
    assert [r.iteration for r in curve] == list(range(1, 31))
    assert curve[-1].valid_loss == pytest.approx(result["log_loss"], rel=1e-6)
    assert curve[-1].train_loss < curve[0].train_loss


def test_every_usable_example_is_scored(spark, sf001, small_model):
    scored = jobs.score_examples(spark, sf001)
    assert scored.columns == ["start_lat", "start_lng", "start_hour2", "label", "prob", "prediction"]
    usable = FE.usable_examples(jobs._examples(spark, sf001)).select("start_lat", "start_lng", "start_hour2", "label")
    assert sorted(map(repr, scored.select(usable.columns).collect())) == sorted(map(repr, usable.collect()))
    mean = {r.label: r.p for r in scored.groupBy("label").agg(F.avg("prob").alias("p")).collect()}
    assert mean[1] > mean[0]
    assert scored.where("prob < 0 or prob > 1 or prediction <> cast(prob > 0.5 as int)").count() == 0


def test_feature_gain_matches_the_trees(spark, sf001, small_model):
    home, _ = small_model
    gains = {}

    def walk(node):
        if node.getClass().getSimpleName() == "InternalNode":
            gains.setdefault(TREE_FEATURES[node.split().featureIndex()], []).append(node.gain() * node.impurityStats().count())
            walk(node.leftChild())
            walk(node.rightChild())

    for tree in PipelineModel.load(f"{home}/model").stages[-1]._java_obj.trees():
        walk(tree.rootNode())
    expected = sorted(((-sum(g) / len(g), name) for name, g in gains.items()))[:15]
    found = jobs.feature_gain(spark, sf001).orderBy("rank").collect()
    assert [(r["rank"], r.feature) for r in found] == [(i, name) for i, (_, name) in enumerate(expected, 1)]
    assert [r.mean_gain for r in found] == pytest.approx([-g for g, _ in expected])
    assert "crossing" in [r.feature for r in found[:5]]


def test_network_and_sequence_models_split_exactly(spark, sf0001):
    n_flat = FE.network_features(jobs._examples(spark, sf0001)).count()
    net = jobs.train_mlp(spark, sf0001, passes=2).collect()[0]
    assert net["n_train"] + net["n_test"] == n_flat and net["n_test"] == math.ceil(n_flat / 10)
    n_seq = FE.sequence_features(jobs._examples(spark, sf0001)).count()
    for result in (jobs.train_sequence_mlp(spark, sf0001, passes=2).collect()[0],
                   jobs.train_sequence_boosted(spark, sf0001, n_trees=3).collect()[0]):
        assert result["n_train"] + result["n_test"] == n_seq and result["n_test"] == n_seq // 10
        assert 0.0 <= result["accuracy"] <= 1.0


def test_tuning_picks_the_best_count(spark, small_model):
    home, _ = small_model
    rows = jobs.run_tune_boosted(spark, home, grid=[2, 4], folds=2).collect()
    assert sorted(r["num_trees"] for r in rows) == [2, 4]
    assert all(0.0 <= r["mean_f1"] <= 1.0 for r in rows)
    best = [r for r in rows if r["best"]]
    top = max(rows, key=lambda r: (r["mean_f1"], -r["num_trees"]))
    assert len(best) == 1 and best[0]["num_trees"] == top["num_trees"]
    tuned = PipelineModel.load(f"{home}/tuned")
    assert tuned.stages[-1].getNumTrees == top["num_trees"]
