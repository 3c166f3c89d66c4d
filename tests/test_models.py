"""Training, evaluation and scoring of the race-outcome models."""

from __future__ import annotations

import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.plans import features, models


@pytest.fixture(scope="module")
def training(spark, request):
    root = request.getfixturevalue("sf01")
    return jobs._checkpointed_training(spark, root)


def test_latest_season_is_held_out(training):
    train, test, season = models.split_by_season(training)
    assert test.select("season").distinct().collect()[0][0] == season
    assert train.agg(F.max("season")).first()[0] < season
    assert train.count() + test.count() == training.count()


def test_an_empty_training_set_is_an_error(training):
    with pytest.raises(ValueError, match="empty"):
        models.split_by_season(training.limit(0))


def test_class_weights_balance_the_classes(spark):
    rows = spark.createDataFrame([(1,)] * 2 + [(0,)] * 6, "y int")
    sums = {r.y: r.w for r in models.balanced_weights(rows, "y").groupBy("y").agg(F.sum("_weight").alias("w")).collect()}
    assert sums == pytest.approx({0: 4.0, 1: 4.0})


def test_metrics_by_hand(spark):
    rows = [(1, 1, 0.9), (1, 0, 0.4), (0, 1, 0.6), (0, 0, 0.1), (0, 0, 0.2)]
    found = models.classification_metrics(spark.createDataFrame(rows, "y int, predicted_label int, predicted_prob double"), "y")
    assert found["accuracy"] == 0.6 and found["precision"] == found["recall"] == 0.5
    assert found["auc"] == pytest.approx(5 / 6)  # of six pairs of a 1 and a 0, only 0.4 against 0.6 is wrong


def test_logistic_beats_chance_and_reloads_as_it_was(training):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    row = models.train_and_evaluate(training, "top10_finish", "logistic", folder)
    assert row["auc"] >= 0.65
    sample = training.limit(50).select(*features.FEATURE_COLUMNS)
    again = [models.score(models.load_model(folder, "logistic", "top10_finish"), sample).select("predicted_prob").collect()
             for _ in range(2)]
    assert again[0] == again[1]
    with pytest.raises(Exception, match="boosted_trees__podium"):
        models.load_model(folder, "boosted_trees", "podium_finish")


def test_unknown_grids_fall_back_to_qualifying(spark):
    rows = spark.createDataFrame([("a", None, 4, None), ("b", 7, 5, 2), ("c", None, None, None), ("d", 3, None, None)],
                                 "driver_id string, grid_position int, qualifying_position int, grid_penalty_positions int")
    assert sorted(map(tuple, models.apply_grid_fallback(rows).collect())) == [("a", 4, 4, 0), ("b", 7, 5, 2)]


def test_hits_misses_and_retirements_are_marked(spark):
    rows = [("r1", "ann", 0.9, 1, 1, 1), ("r1", "bob", 0.8, 1, 5, 0), ("r1", "cid", 0.1, 0, None, 0),
            ("r2", "bob", 0.5, 1, None, None), ("r2", "ann", 0.5, 1, None, None)]
    scored = spark.createDataFrame(rows, "race_id string, driver_id string, predicted_prob double, predicted_label int, "
                                         "finish_position int, podium_finish int").withColumns(
        {"grid_position": F.lit(1), "qualifying_position": F.lit(1)})
    found = models.rank_race_predictions(scored, "podium_finish").orderBy("race_id", "predicted_rank").collect()
    assert [(r.driver_id, r.outcome, r.race_accuracy) for r in found] == [
        ("ann", "hit", 0.5), ("bob", "miss", 0.5), ("cid", "dnf", 0.5), ("ann", None, None), ("bob", None, None)]


def test_trees_are_fitted_on_evenly_dealt_rows(spark):
    uneven = spark.range(0, 4000, 1, 2).where("id < 2000 or id >= 3990")
    sizes = models._dealt_evenly(uneven).groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(sizes) % spark.sparkContext.defaultParallelism == 0 and sizes.max() - sizes.min() <= 2


def test_compared_models_are_fitted_side_by_side(spark, monkeypatch):
    rows = [(s, g, int(g <= 10), int(g <= 3)) for s in (2023, 2024) for g in (1, 5, 15)]
    frame = spark.createDataFrame(rows, "season int, grid_position int, top10_finish int, podium_finish int")
    all_started = threading.Barrier(4, timeout=20)

    def fit(training, target, kind, folder, split):
        all_started.wait()
        return {"test_season": split[2], "accuracy": 1.0, "precision": 1.0, "recall": 1.0, "auc": 1.0}

    monkeypatch.setattr(jobs, "_checkpointed_training", lambda *_: frame)
    monkeypatch.setattr(models, "train_and_evaluate", fit)
    found = [(r.model, r.target, r.test_season) for r in jobs.compare_models(spark, "nowhere", lake="nowhere").collect()]
    assert found == [(k, t, 2024) for k in models.MODEL_KINDS for t in models.TARGETS]
