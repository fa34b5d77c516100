"""Cross-validation and selection mechanics, with small grids so the suite stays quick."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from mixlab.operators import models
from mixlab.plans import modelling

FOREST = {"numTrees": [20, 30], "maxDepth": [6]}
BOOSTED = {"maxIter": [10], "maxDepth": [3], "stepSize": [0.1, 0.3]}


def test_grid_search_shape_and_winner(spark, small_dir):
    grid = modelling.grid_search_cv_job(spark, small_dir, FOREST, BOOSTED).collect()
    fams = {}
    for r in grid:
        fams.setdefault(r.family, []).append(r)
    assert {f: len(v) for f, v in fams.items()} == {"linear": 1, "forest": 2, "boosted": 2}
    for rows in fams.values():
        assert sum(r.chosen for r in rows) == 1
        best = min(rows, key=lambda r: r.cv_rmse_mean)
        assert best.chosen
    assert fams["linear"][0].params == {}


def test_folds_cover_training_part(spark, small_dir):
    rows = modelling.split_rows(spark, small_dir).filter(F.col("part") == "train")
    counts = {r.fold: r["count"] for r in rows.groupBy("fold").count().collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4]
    assert sum(counts.values()) == rows.count()


def test_selection_saves_a_reloadable_winner(spark, small_dir):
    board, model, path = modelling.train_select(spark, small_dir, FOREST, BOOSTED)
    rows = board.collect()
    assert [r.model for r in rows] == ["linear", "forest", "boosted"]
    assert sum(r.selected for r in rows) == 1
    winner = [r for r in rows if r.selected][0]
    assert winner.rmse == min(r.rmse for r in rows)
    linear = [r for r in rows if r.model == "linear"][0]
    forest = [r for r in rows if r.model == "forest"][0]
    assert forest.rmse < 0.9 * linear.rmse
    reloaded = PipelineModel.load(path)
    df = modelling.engineered_rows(spark, small_dir)
    from mixlab.operators import scoring

    a = scoring.raw_prediction(df.select("test_id", *models.profile.FEATURES), model, "p").orderBy("test_id").toPandas()["p"]
    b = scoring.raw_prediction(df.select("test_id", *models.profile.FEATURES), reloaded, "p").orderBy("test_id").toPandas()["p"]
    assert np.array_equal(a.to_numpy(), b.to_numpy())


def test_leaderboard_gap_identity(spark, small_dir):
    board = modelling.model_comparison_job(spark, small_dir, FOREST, BOOSTED, [1.0, 10.0], [0.1, 1.0]).collect()
    assert [r.Model for r in board] == ["LinearRegression", "Ridge", "Lasso", "RandomForest", "BoostedTrees"]
    for r in board:
        assert abs(r.CV_RMSE_Mean - r.RMSE - r.Generalization_Gap) <= 0.0015
        assert (r.Best_Alpha is None) == (r.Model not in ("Ridge", "Lasso"))
