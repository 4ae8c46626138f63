"""One-pass least squares against MLlib and dense algebra, and the jobs built on it."""

import gc

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from lodgekit.operators.held import HeldRows
from lodgekit.operators.least_squares import feature_moments
from lodgekit.plans import cleaning, feature_gain, models


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(4)
    x = draw.standard_normal((600, 4)) * [1, 20, 0.01, 3] + [0, 500, -77, 2]
    x[:, 3] = 7  # a constant feature
    tags = [[t for t in "abc" if draw.random() < 0.3] for _ in x]
    y = x @ [3, 0.2, 40, 0] + [2 * ("a" in t) - ("b" in t) for t in tags] + draw.standard_normal(600)
    part = np.where(draw.random(600) < 0.7, "fit", "valid")
    data = [(p, a.tolist(), t, float(b)) for p, a, t, b in zip(part, x, tags, y)]
    return spark.createDataFrame(data, "part string, x array<double>, tags array<string>, y double").repartition(5).cache()


def test_moments_match_dense_algebra(rows):
    moments = feature_moments(rows, F.col("part"), F.col("x"), F.col("y"), F.col("tags"), ["a", "b"])
    for part, found in moments.items():
        chosen = [r for r in rows.collect() if r.part == part]
        dense = np.array([[*r.x, "a" in r.tags, "b" in r.tags, r.y] for r in chosen])
        assert found.n == len(dense) and np.allclose(found.means, dense.mean(axis=0), rtol=1e-12)
        assert np.allclose(found.products, np.cov(dense.T, bias=True) * len(dense), rtol=1e-9, atol=1e-8)
    assert set(moments) == {"fit", "valid"}


@pytest.mark.parametrize("reg_param", [0.0, 0.01, 0.1, 1.0])
def test_ridge_agrees_with_mllib(rows, reg_param):
    moments = feature_moments(rows, F.col("part"), F.col("x"), F.col("y"))
    fit = moments["fit"].solve(reg_param=reg_param)
    vectors = rows.withColumn("features", array_to_vector("x"))
    model = LinearRegression(labelCol="y", regParam=reg_param).fit(vectors.where("part = 'fit'"))
    assert np.allclose(fit.coefficients, model.coefficients, rtol=1e-6, atol=1e-9)
    assert fit.intercept == pytest.approx(model.intercept, rel=1e-6)
    summary = model.evaluate(vectors.where("part = 'valid'"))
    assert fit.scores(moments["valid"]) == pytest.approx((summary.r2, summary.rootMeanSquaredError), rel=1e-8)


def test_features_that_determine_each_other(rows):
    twice = feature_moments(rows, F.col("part"), F.concat("x", "x"), F.col("y"))
    once = feature_moments(rows, F.col("part"), F.col("x"), F.col("y"))
    scores = [m["fit"].solve().scores(m["valid"]) for m in (twice, once)]
    assert scores[0] == pytest.approx(scores[1], rel=1e-7)


def test_constant_label_and_no_rows(spark, rows):
    flat = feature_moments(rows, F.lit("all"), F.col("x"), F.lit(2.0))["all"]
    assert flat.solve().scores(flat) == (None, pytest.approx(0, abs=1e-9))
    assert feature_moments(rows.limit(0), F.lit("all"), F.col("x"), F.col("y")) == {}


def test_tuning_stops_by_the_rule(spark, sf001):
    tried = models.tune_until_score(spark, sf001).orderBy("candidate_no").collect()
    assert [r.reg_param for r in tried] == models.TUNE_CANDIDATES[: len(tried)]
    assert all(r.validation_r2 < models.TUNE_TARGET_R2 for r in tried[:-1])
    assert [r.candidate_no for r in tried if r.chosen] == [max(tried, key=lambda r: r.validation_r2).candidate_no]


def test_feature_groups_only_help_in_training(spark, sf001):
    sets = {r.feature_set: r for r in feature_gain.price_feature_group_gain(spark, sf001).collect()}
    groups = ["neighbourhood", "landmarks", "availability", "amenities", "reviews"]
    assert sorted(sets) == sorted(["base", *groups, "all"])
    assert sets["all"].added_features == sum(sets[g].added_features for g in groups)
    assert [sets[g].added_features for g in ("base", "landmarks", "availability", "reviews")] == [0, 1, 4, 2]
    for r in sets.values():
        assert sets["base"].train_r2 - 1e-9 <= r.train_r2 <= sets["all"].train_r2 + 1e-9 <= 1


def test_held_rows_are_loaded_on_opening_and_released(spark, sf001):
    stored = spark.sparkContext._jsc.getPersistentRDDs
    before = len(stored())
    with HeldRows(spark.range(1000).repartition(4)) as held:
        assert held.count == 1000 and len(stored()) == before + 1
    assert len(stored()) == before
    report = cleaning.cache_selected_listings(spark, sf001)
    assert len(stored()) == before + 1
    assert report.first().row_count == cleaning.snapshots(spark, sf001).count()
    del report
    gc.collect()
    assert len(stored()) == before
