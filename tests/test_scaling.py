"""Tests for memory use, parallelism and computation reuse in model jobs on large tables."""

from itertools import groupby
from threading import Event

import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    median,
    sequence,
    spark_partition_id,
)

from cashcycle import runtime, session
from cashcycle.models import fitting, vectors
from cashcycle.models.fitting import ClassificationSpec, RegressionSpec, fit_all
from cashcycle.models.learners import DECLARED, Forest, SingleTree
from cashcycle.models.targets import LogRatioTransform, TargetTransform
from cashcycle.operators import medians
from cashcycle.operators.code_tables import CodeTable
from tests.support import TINY_MODEL_SIZE, make_df, get_physical_plan


def make_training_df(spark, n_rows=200):
    df = spark.range(n_rows).selectExpr(
        "id", "id % 7 AS x", "id AS y", "string(id % 2) AS kind"
    )
    signals = {"y": [lit(0)], "kind": [lit(0)]}
    return vectors.build_training_set(df, ["x"], ["id"], signals).rows


def test_fitted_classifier_has_no_training_summary_to_serialize(spark):
    fitted = ClassificationSpec(Forest(2, 1.0, 1), "kind").fit(
        make_training_df(spark), TINY_MODEL_SIZE
    )
    assert not fitted.model.hasSummary


def test_fits_run_sequentially_only_when_data_exceeds_cache(spark, monkeypatch):
    train_df = make_training_df(spark)
    specs = dict.fromkeys("ab", RegressionSpec(SingleTree(1, 1), TargetTransform("y")))

    def fits_run_concurrently(timeout):
        active_fits, overlap_event = [], Event()

        def stub_fit(estimator, labelled_df):
            active_fits.append(estimator)
            if len(active_fits) > 1:
                overlap_event.set()
            overlap_event.wait(timeout)
            active_fits.remove(estimator)

        monkeypatch.setattr(DecisionTreeRegressor, "fit", stub_fit)
        assert list(fit_all(specs, train_df, TINY_MODEL_SIZE)) == ["a", "b"]
        return overlap_event.is_set()

    assert fits_run_concurrently(timeout=60)
    monkeypatch.setattr(runtime, "cache_bytes", lambda _: 1_000, raising=False)
    assert not fits_run_concurrently(timeout=1)


def test_wide_table_settings_apply_without_mutating_session(spark, monkeypatch):
    method_limit_key = "spark.sql.codegen.hugeMethodLimit"
    partition_num_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    base_session = spark.newSession()
    base_session.conf.unset(method_limit_key)
    monkeypatch.setattr(session, "_WIDE_BYTES_PER_TASK", 100_000)
    df = runtime.materialize(
        base_session.range(200_000).selectExpr("xxhash64(id) AS noise")
    )
    tuned_conf = session.with_wide_table_settings(df).sparkSession.conf
    assert (
        tuned_conf.get(method_limit_key) == "8000"
        and int(tuned_conf.get(partition_num_key)) >= 16
    )
    materialized_df = runtime.materialize(df, wide=True)
    assert (
        materialized_df.sparkSession is base_session
        and base_session.conf.get(method_limit_key, None) is None
    )
    assert (
        materialized_df.count() == 200_000 and materialized_df.exceptAll(df).isEmpty()
    )


def count_shuffles_with_column(column, df):
    plan = df._jdf.queryExecution().executedPlan().initialPlan()

    def count_exchanges(node):
        children = node.children()
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        return shuffles_column + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    return count_exchanges(plan)


def test_training_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_MAX_ROWS_PER_TASK", 500, raising=False)
    n_rows = 500 * 4 * max(spark.sparkContext.defaultParallelism, 8)
    partition_sizes_df = (
        make_training_df(spark, n_rows).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_sizes_df.collect()]
    assert sum(sizes) == n_rows and max(sizes) < 1.25 * 500


def test_low_cardinality_columns_are_encoded_without_join_on_large_table(spark):
    entries = [(0, "a", [1 / 3]), (0, "", [2.0]), (0, None, [3.0])]
    entries += [(1, str(n), [n / 7]) for n in range(200)]
    schema = "position int, category string, code array<double>"
    code_table = CodeTable.store(make_df(spark, schema, entries), ["kind", "client"])
    rows = [(1, "a", "5"), (2, "", "new"), (3, None, None), (4, "new", "199")]
    df = make_df(spark, "id int, kind string, client string", rows)
    large_df = df.join(spark.range(2_000_000), "id", "left_semi")
    encoded_df = code_table.attach(large_df, ["id"])
    assert get_physical_plan(encoded_df).count("LeftOuter") == 1
    expected = [([1 / 3], [5 / 7]), ([2.0], None), ([3.0], None), (None, [199 / 7])]
    assert [row[3:] for row in sorted(encoded_df.collect())] == expected


def capture_forest_training_rows(monkeypatch):
    """Patch RandomForestRegressor.fit to record each call's rows in order, with partition IDs."""
    captured = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(estimator, labelled_df):
        captured.append(labelled_df.withColumn("task", spark_partition_id()).collect())
        return original_fit(estimator, labelled_df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(fitting, "_WORTH_SORTING", 100, raising=False)
    return captured


def test_forests_on_large_table_train_on_all_rows_clustered_within_partitions(
    spark, monkeypatch
):
    df = spark.range(700).selectExpr(
        "id", "id % 7 AS x", "id % 7 AS y", "string(x) AS kind"
    )
    signals = {"y": [lit(0)], "kind": [lit(0)]}
    null_size_df = df.withColumn("size", lit(None).cast("double"))
    train_df = vectors.build_training_set(
        null_size_df, ["x"], ["id"], signals, ["size"]
    ).rows
    captured = capture_forest_training_rows(monkeypatch)
    specs = {
        "number": RegressionSpec(Forest(2, 1.0, 1), TargetTransform("y")),
        "text": ClassificationSpec(Forest(2, 1.0, 1), "kind"),
        "one_tree": RegressionSpec(SingleTree(4, 1), TargetTransform("y")),
    }
    scored_df = fitting.score_all(fit_all(specs, train_df, DECLARED), train_df)
    assert (
        scored_df.filter("number = y AND one_tree = y AND text = kind").count() == 700
    )
    (train_rows,) = captured
    assert sorted(row.label for row in train_rows) == sorted(n % 7 for n in range(700))
    run_keys = [key for key, _ in groupby((row.task, row.label) for row in train_rows)]
    assert len(run_keys) == len(set(run_keys))
    assert not fit_all(
        {"ratio": RegressionSpec(Forest(2, 1.0, 1), LogRatioTransform("y", "size"))},
        train_df,
        TINY_MODEL_SIZE,
    )


def test_training_vectors_are_not_shuffled(spark, monkeypatch):
    captured = []
    original_materialize = vectors.materialize
    monkeypatch.setattr(
        vectors,
        "materialize",
        lambda df, wide: captured.append(df) or original_materialize(df),
    )
    input_df = spark.range(200).selectExpr(
        "id", "id % 7 AS x", "id AS y", "string(id % 2) AS kind"
    )
    training_set = vectors.build_training_set(
        input_df, ["x", "kind"], ["id"], {"y": [col("y")]}
    )
    assert count_shuffles_with_column("features_for_y", captured[0]) == 0
    assert sorted(row.y for row in training_set.rows.collect()) == list(range(200))


def test_ratio_models_compute_median_size_once(spark, monkeypatch):
    train_df = make_training_df(spark).withColumn("size", col("y") + 1)
    calls = []
    original_fitted = LogRatioTransform.fitted
    monkeypatch.setattr(
        LogRatioTransform,
        "fitted",
        lambda *args: calls.append(args) or original_fitted(*args),
    )
    specs = {
        str(n): RegressionSpec(SingleTree(n, 1), LogRatioTransform("y", "size"))
        for n in (1, 2, 3)
    }
    models = fit_all(specs, train_df, TINY_MODEL_SIZE)
    assert (
        len(calls) == 1
        and [model.target.median_size for model in models.values()] == [100.5] * 3
    )


@pytest.mark.parametrize("is_misled", [False, True])
def test_large_table_medians_use_full_sort_only_when_bracket_misses(
    spark, monkeypatch, is_misled
):
    input_df = spark.range(4_000).selectExpr(
        "double(hash(id)) AS even",
        "if(id = 0, NULL, sqrt(id)) AS odd",
        "double(id % 2) AS halves",
        "double(id % 9 = 0) AS flag",
        "if(id % 3 = 0, double('nan'), id) AS some_nan",
        "double(NULL) AS empty",
    )
    captured = []
    original_materialize = medians.materialize
    monkeypatch.setattr(
        medians,
        "materialize",
        lambda df, wide: captured.append(df) or original_materialize(df),
    )
    monkeypatch.setattr(medians, "IN_MEMORY_ROWS", 1_000)
    if is_misled:
        monkeypatch.setattr(medians, "_BRACKET", [0.1, 0.2])
    expected = input_df.agg(
        *[median(name).alias(name) for name in input_df.columns]
    ).first()
    assert medians.table_medians(input_df, input_df.columns) == expected.asDict()
    assert bool(captured) == is_misled


@pytest.mark.parametrize("in_memory_rows", [1_000, 100_000])
def test_weighted_median_matches_median_of_replicated_rows(
    spark, monkeypatch, in_memory_rows
):
    monkeypatch.setattr(medians, "IN_MEMORY_ROWS", in_memory_rows)
    df = spark.range(2_000).selectExpr(
        "sqrt(id) AS root",
        "if(id % 5 = 0, NULL, double(hash(id))) AS gaps",
        "double(NULL) AS empty",
        "int(1 + id / 500) AS copies",
    )
    replicated_df = df.withColumn("copy", explode(sequence(lit(1), "copies")))
    columns = df.columns[:-1]
    expected = replicated_df.agg(
        *[median(name).alias(name) for name in columns]
    ).first()
    assert medians.table_medians(df, columns, weight=col("copies")) == expected.asDict()
