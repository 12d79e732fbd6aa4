"""Tests for target transforms, feature encoding and fitting on synthetic data with a known signal."""

import math

import pytest
from pyspark.sql.functions import col, expr, lit
from cashcycle.models.fitting import ClassificationSpec, RegressionSpec
from cashcycle.models.learners import (
    ADAPTIVE,
    DECLARED,
    Boosting,
    Forest,
    ModelSize,
    SingleTree,
)
from cashcycle.models.targets import (
    LogTransform,
    LogRatioTransform,
    ShiftedLogTransform,
    SignedLogTransform,
    TargetTransform,
)
from cashcycle.models.vectors import BY_CLASS, FeatureEncoder, build_training_set
from cashcycle.session import temporary_setting
from cashcycle.sources.filesystem import Location
from tests.support import TINY_MODEL_SIZE, make_df

STUMP = SingleTree(depth=1, min_leaf=1)


def make_training_df(spark, schema, rows, features, label):
    df = make_df(
        spark, f"id int, {schema}", [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    return build_training_set(df, features, ["id"], {label: [lit(0)]}, df.columns).rows


@pytest.mark.parametrize(
    "target",
    [
        TargetTransform("days"),
        ShiftedLogTransform("days"),
        SignedLogTransform("days"),
        LogTransform("cost"),
        LogRatioTransform("cost", "size"),
    ],
    ids=lambda target: type(target).__name__,
)
def test_target_transforms_are_invertible(spark, target):
    df = make_df(
        spark, "days int, cost double, size double", [(-9, 0.0, 2.0), (400, 1e6, 0.5)]
    )
    fitted = target.fitted(df)
    for label, restored in df.select(
        target.label, fitted.inverse(fitted.forward())
    ).collect():
        assert restored == pytest.approx(label, abs=1e-9)


def test_target_transforms_handle_out_of_range_and_null_values(spark):
    schema = "days int, size double"
    train_df = make_df(spark, schema, [(-3, 10.0), (5, 30.0), (0, None)])
    test_df = make_df(spark, schema, [(-50, None)])
    shifted_log = ShiftedLogTransform("days").fitted(train_df).forward()
    half_median_size = (
        LogRatioTransform("days", "size").fitted(train_df).inverse(lit(math.log(1.5)))
    )
    assert test_df.select(shifted_log, half_median_size).first() == pytest.approx(
        (0, 10)
    )


def test_reloaded_encoder_imputes_nulls_and_encodes_categories(spark, output_dir):
    schema = "y int, size double, flag boolean, empty double, kind string, blank string"
    train_rows = [
        (2, 19_001.0, True, None, "b"),
        (4, 19_002.5),
        (12, 80_000.0, True, None, "a"),
    ]
    train_df = make_df(spark, schema, train_rows)
    FeatureEncoder.fit(train_df, train_df.columns[1:], {"y": [col("y")]}, "y").save(
        Location(spark, output_dir)
    )
    encoder = FeatureEncoder.load(Location(spark, output_dir))
    assert encoder.names == ["size", "flag", "kind"]
    test_df = make_df(
        spark,
        schema,
        [(1, math.inf, None, 1.0, "new"), (999, 7.0, False), train_rows[2]],
    )
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        encoded = sorted(encoder.encode(test_df, ["y"], ["y"]).collect())
    assert [list(row.features_for_y) for row in encoded] == [
        [19_002.5, 1, 0, 6],
        [80_000, 1, 1 / 3, pytest.approx((12 + 3.75 * 6) / 4.75)],
        [7, 0, 1 / 3, pytest.approx((4 + 3.75 * 6) / 4.75)],
    ]


def test_target_encoding_covers_all_categories_without_label_leakage(spark):
    df = spark.range(5_000).selectExpr("id", "string(id) AS client", "id AS y")
    training_set = build_training_set(df, ["client"], ["id"], {"y": [col("y")]})
    codes_df = training_set.encoder.categories.table.entries(["client"])
    assert codes_df.count() == codes_df.select("code").distinct().count() == 5_000
    assert {tuple(row.features_for_y) for row in training_set.rows.collect()} == {
        (1 / 5_000, 2_499.5)
    }


@pytest.mark.parametrize(("n_classes", "n_axes"), [(3, 2), (8, 7), (40, 16)])
def test_class_encoding_separates_equally_frequent_clients(spark, n_classes, n_axes):
    df = spark.range(12_000).selectExpr(
        "id",
        "string(id % 400) AS client",
        "string(pmod(hash(id), 300)) AS noise",
        f"md5(string(id % 400 % {n_classes})) AS kind",
    )
    train_df = df.filter("id < 9600")
    test_df = df.filter("id >= 9600")
    training_set = build_training_set(
        train_df, ["client", "noise"], ["id"], {"kind": BY_CLASS}
    )
    assert training_set.encoder.categories.n_axes == [n_axes, 1]
    model = ClassificationSpec(SingleTree(depth=8, min_leaf=8), "kind").fit(
        training_set.rows, DECLARED
    )
    scored_df = model.score(
        training_set.encoder.encode(test_df, ["id"], ["kind"]), "found"
    )
    assert scored_df.filter("found = kind").count() >= 0.99 * 2_400


def test_class_encoding_has_no_label_leakage(spark):
    df = spark.range(600).selectExpr(
        "id", "string(id) AS client", "string(id % 3) AS kind"
    )
    training_set = build_training_set(df, ["client"], ["id"], {"kind": BY_CLASS})
    assert {tuple(row.features_for_kind) for row in training_set.rows.collect()} == {
        (1 / 600, 0)
    }


def test_boosting_rounds_adapt_to_data_and_are_reused_on_refit(spark):
    df = spark.range(3_000).selectExpr(
        "id", "id % 30 AS x", "pmod(hash(id), 9) AS noise"
    )
    labels = {"noise": [lit(0)], "slope": [lit(0)]}
    labelled_df = df.withColumn("slope", expr("x + noise"))
    train_df = build_training_set(labelled_df, ["x"], ["id"], labels).rows
    noise_spec, slope_spec = (
        RegressionSpec(Boosting(4, 0.5, 1, 1), TargetTransform(label))
        for label in labels
    )
    fitted = slope_spec.fit(train_df, ADAPTIVE)
    assert (
        noise_spec.fit(train_df, ADAPTIVE).model.getNumTrees
        < 4
        < fitted.model.getNumTrees
    )
    refitted = noise_spec.settled(fitted).fit(train_df, ADAPTIVE).model
    assert refitted.getNumTrees == fitted.model.getNumTrees
    assert noise_spec.fit(train_df.limit(200), ADAPTIVE).model.getNumTrees == 4


def test_classifier_supports_high_cardinality_labels(spark):
    rows = [(n // 39, n % 39, f"type {n:04d}") for n in range(1_500)]
    train_df = make_training_df(
        spark, "x int, z int, kind string", rows, ["x", "z"], "kind"
    )
    model = ClassificationSpec(SingleTree(depth=30, min_leaf=1), "kind").fit(
        train_df, DECLARED
    )
    scored = model.score(train_df, "found").collect()
    assert len(scored) == 1_500 and {row.found for row in scored} <= {
        row.kind for row in scored
    }
    assert sum(row.found == row.kind for row in scored) > 900


def test_ratio_model_is_skipped_when_all_sizes_are_null(spark):
    train_df = make_training_df(
        spark, "x int, cost double, size double", [(1, 5.0, None)], ["x"], "cost"
    )
    assert (
        RegressionSpec(STUMP, LogRatioTransform("cost", "size")).fit(
            train_df, TINY_MODEL_SIZE
        )
        is None
    )


@pytest.mark.parametrize(("balanced", "verdict"), [(True, "rare"), (False, "common")])
def test_class_balancing_enables_minority_class_prediction(spark, balanced, verdict):
    rows = [(0, "common")] * 80 + [(1, "common")] * 15 + [(1, "rare")] * 5
    train_df = make_training_df(spark, "x int, kind string", rows, ["x"], "kind")
    model = ClassificationSpec(STUMP, "kind", balanced).fit(train_df, TINY_MODEL_SIZE)
    assert {
        row.found for row in model.score(train_df.filter("x = 1"), "found").collect()
    } == {verdict}


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (DECLARED, (9, 3, 6, 2, 0.6)),
        (ModelSize(scale=2, extra_depth=1), (18, 4, 12, 2, 0.3)),
    ],
)
def test_fitted_model_matches_requested_size(spark, size, expected):
    train_df = make_training_df(
        spark, "x int, y int", [(n, n * n) for n in range(400)], ["x"], "y"
    )
    forest = (
        RegressionSpec(Forest(9, 1.0, 1, depth=3), TargetTransform("y"))
        .fit(train_df, size)
        .model
    )
    boosted = (
        RegressionSpec(Boosting(6, 0.6, 2, 1), TargetTransform("y"))
        .fit(train_df, size)
        .model
    )
    shapes = [
        (len(m.trees), max(tree.depth for tree in m.trees)) for m in (forest, boosted)
    ]
    assert (*shapes[0], *shapes[1], 2 * boosted.treeWeights[-1]) == expected
