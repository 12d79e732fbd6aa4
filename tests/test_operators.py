"""Tests comparing generic operators with brute-force results on data with a hot key, ties and nulls."""

import math
import statistics
import time
from collections import Counter, defaultdict
from contextlib import ExitStack
from datetime import date, timedelta
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rand, spark_partition_id, when

from cashcycle.operators import history, ranking
from cashcycle.operators.code_tables import CodeTable
from cashcycle.operators.components import connected_components
from cashcycle.operators.encoding import OrdinalEncoding
from cashcycle.operators.joins import first_per_key, lookup_join, salted_lookup_join
from cashcycle.operators.medians import aggregate_with_medians
from cashcycle.operators.profiling import (
    approximate_column_profile,
    column_profile,
    drop_constant_columns,
)
from cashcycle.operators.ranking import nulls_last, with_rank, top_per_group
from cashcycle.operators.reshaping import union_all
from cashcycle.operators.splits import temporal_split
from cashcycle.session import temporary_setting
from tests.support import assert_same_records, make_df, get_physical_plan, records

START = date(2024, 1, 1)
SCHEMA = "id string, key string, day date, value int"


@pytest.fixture(scope="module")
def events():
    rng = Random(1)
    keys = ["hot"] * 12 + [None] * 4 + list("abcdefghijklmnopqrst")
    days = [None, *[START] * 10, *[START + timedelta(offset) for offset in range(20)]]
    return [
        {
            "id": f"{rng.choice('zé😀￮0')}{i}",
            "key": rng.choice(keys),
            "day": rng.choice(days),
            "value": rng.randrange(-5, 50),
        }
        for i in range(3000)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row["key"]].append(row)
    return groups


def largest_partition_fraction(df):
    sizes = Counter(
        row["task"] for row in records(df.withColumn("task", spark_partition_id()))
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("keys", [["key"], []])
def test_ranks_and_running_sums_match_python_sort(spark, events, keys):
    df = make_df(spark, SCHEMA, events)
    result = records(
        with_rank(df, keys, [*nulls_last("day"), "id"], {"sum": col("value")})
    )
    assert len(result) == len(events)
    for group in group_by_key(result).values() if keys else [result]:
        group.sort(key=lambda row: (row["day"] or date.max, row["id"]))
        running_sums = list(accumulate(row["value"] for row in group))
        assert [row["rank"] for row in group] == list(range(1, len(group) + 1))
        assert [row["running_sum"] for row in group] == running_sums
        assert {(row["group_size"], row["total_sum"]) for row in group} == {
            (len(group), running_sums[-1])
        }


def test_ranking_distributes_skewed_group_across_partitions(spark):
    df = spark.range(60_000).withColumn(
        "key", when(col("id") > 5, 0).otherwise(col("id"))
    )
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert largest_partition_fraction(with_rank(df, ["key"], ["id"])) < 0.3


def test_ranking_scales_to_max_slices(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_slice_count", lambda _: ranking.MAX_SLICES)
    start_time = time.monotonic()
    assert (
        with_rank(spark.range(200_000), [], ["id"]).filter("rank != id + 1").isEmpty()
    )
    assert time.monotonic() - start_time < 90


def test_lookup_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    key = when(col("id") % 2 == 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(0, 200_000, numPartitions=16).select(
        key.alias("key"), rand(1).alias("x")
    )
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with ExitStack() as stack:
        for name, value in large_table_settings.items():
            stack.enter_context(temporary_setting(spark, name, value))
        assert (
            largest_partition_fraction(
                lookup_join(df, df.groupBy("key").count(), ["key"])
            )
            < 0.15
        )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_reduces_skew_and_matches_unsalted_join(spark, how):
    key = when(col("id") % 4 == 0, col("id")).when(col("id") % 4 < 3, -1)
    df = spark.range(40_000).withColumn("key", key)
    lookup_df = df.groupBy("key").count().filter(~col("key").eqNullSafe(8))
    expected = records(lookup_join(df, lookup_df, ["key"], how))
    with (
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        salted_df = salted_lookup_join(df, lookup_df, ["key"], ["id"], how)
        assert largest_partition_fraction(salted_df) < 0.3
        assert_same_records(records(salted_df), expected)


def test_code_table_shuffle_count_is_independent_of_column_count(spark):
    def check_attach_and_count_operators(n_columns):
        columns = [f"c{position}" for position in range(n_columns)]
        codes = {None: 1, "": 2, "a": 3}
        entries = [
            (i, name, 10 * i + codes[name]) for i in range(n_columns) for name in codes
        ]
        entries = make_df(spark, "position int, category string, code int", entries)
        rng = Random(n_columns)
        rows = [
            (n // 2 or None, *rng.choices([*codes, "new"], k=n_columns))
            for n in range(60)
        ]
        df = make_df(
            spark, ", ".join(["id int", *[f"{name} string" for name in columns]]), rows
        )
        code_table = CodeTable.store(entries, columns)
        expected = Counter(
            (
                *row,
                *[
                    codes.get(name) and 10 * i + codes[name]
                    for i, name in enumerate(row[1:])
                ],
            )
            for row in rows
        )
        assert Counter(code_table.attach(df, ["id"]).collect()) == expected
        with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            encoded_df = code_table.attach(df, ["id"])
            plan = get_physical_plan(encoded_df)
            assert Counter(encoded_df.collect()) == expected
        return plan.count("Exchange hashpartitioning"), plan.count("Join")

    assert (
        check_attach_and_count_operators(2)
        == check_attach_and_count_operators(9)
        == (5, 2)
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark, events):
    top_df = top_per_group(make_df(spark, SCHEMA, events), ["key"], ["id"], 2)
    expected = [
        sorted(row["id"] for row in group)[:2]
        for group in group_by_key(events).values()
    ]
    assert sorted(row["id"] for row in records(top_df)) == sorted(sum(expected, []))
    assert "Partial" in top_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("in_memory_rows", [0, 10_000])
def test_in_memory_and_sort_based_medians_are_exact(spark, events, in_memory_rows):
    median_exprs = {
        "tied": col("value"),
        "spread": F.hash("id") / 7,
        "sparse": when(col("key") == "a", col("value")),
    }
    df = make_df(spark, SCHEMA, events)
    groups = group_by_key(records(df.withColumns(median_exprs)))
    result = records(
        aggregate_with_medians(df, ["key"], median_exprs, (), in_memory_rows)
    )
    assert len(result) == len(groups)
    for actual in result:
        assert actual["n_rows"] == len(groups[actual["key"]])
        for name in median_exprs:
            values = [
                row[name] for row in groups[actual["key"]] if row[name] is not None
            ]
            assert actual[name] == (statistics.median(values) if values else None)


@pytest.mark.parametrize("n_rows", [0, 1, 5, 6, 3000])
@pytest.mark.parametrize("one_day", [False, True])
def test_temporal_split_holds_out_latest_20_percent(spark, events, n_rows, one_day):
    rows = [row | {"day": None} if one_day else row for row in events[:n_rows]]
    df = make_df(spark, SCHEMA, rows)
    result = records(df.withColumn("split", temporal_split(df, "day", ["id"])))
    result.sort(key=lambda row: (row["day"] or date.min, row["id"]))
    n_test = math.ceil(n_rows / 5)
    assert [row["split"] for row in result] == ["train"] * (n_rows - n_test) + [
        "test"
    ] * n_test


@pytest.mark.parametrize("keys", [["key"], []])
def test_history_aggregates_strictly_earlier_rows(spark, events, keys):
    rows = events[:400]
    df = make_df(spark, SCHEMA, rows)
    increments = [
        df.select(*keys, "day", lit(1).alias("n"), col("value").alias("sum")),
        history.first_seen_increments(df, keys, "value", "kinds"),
    ]
    aggregates = {"mean": history.mean("sum", "n"), "n_kinds": history.total("kinds")}
    targets_df = df.withColumnRenamed("day", "asked")
    history_spec = history.HistorySpec(keys, increments, aggregates)
    result = records(history.with_history(targets_df, "asked", history_spec))
    assert len(result) == len(rows)
    for actual in result:
        prior_values = [
            row["value"]
            for row in rows
            if (row["day"] or date.max) < (actual["asked"] or date.min)
            and all(row[key] == actual[key] for key in keys)
        ]
        assert actual["n_kinds"] == len(set(prior_values))
        assert actual["mean"] == (
            pytest.approx(statistics.mean(prior_values)) if prior_values else None
        )


def test_asof_join_returns_latest_prior_state_including_nulls(spark):
    days = [START + timedelta(offset) for offset in range(4)]
    states = [
        ("a", days[0], 1),
        ("a", days[2], None),
        (None, days[0], 7),
        ("a", None, 99),
    ]
    expected = {
        ("a", days[0]): None,
        ("a", days[2]): 1,
        ("a", days[3]): None,
        ("a", None): None,
        (None, days[1]): 7,
        ("b", days[3]): None,
    }
    joined_df = history.asof_join(
        make_df(spark, "key string, asked date", list(expected)),
        "asked",
        make_df(spark, "key string, day date, value int", states),
        ["key"],
    )
    assert {(row.key, row.asked): row.value for row in joined_df.collect()} == expected


def test_connected_components_handles_long_chains_and_large_stars(spark):
    chain = [(f"c{step}", f"c{step + 1}") for step in range(300)]
    star = [("s", f"s{leaf}") for leaf in range(500)]
    cycle = [("r1", "r2"), ("r2", "r3"), ("r3", "r1"), ("r2", "r1")]
    edges_df = make_df(
        spark, "left string, right string", [*chain, *star, *cycle, ("l", "l")]
    )
    members = defaultdict(list)
    for row in records(connected_components(edges_df)):
        members[row["component"]].append(row["node"][0])
    assert sorted(members.values()) == [["c"] * 301, ["l"], ["r"] * 3, ["s"] * 501]


def test_first_per_key_preserves_nulls(spark):
    df = make_df(spark, "key string, at int, value int", [("a", 2, 5), ("a", 1, None)])
    assert records(first_per_key(df, ["key"], "at")) == [
        {"key": "a", "at": 1, "value": None}
    ]


def test_union_aligns_columns_by_name(spark):
    union_df = union_all(
        [make_df(spark, "a int, b int", [(1, 2)]), make_df(spark, "b int", [(3,)])]
    )
    assert records(union_df) == [{"a": 1, "b": 2}, {"a": None, "b": 3}]


def test_ordinal_encoding_is_fitted_on_training_rows_only(spark):
    schema = "size double, unknown double, kind string"
    train_rows = [(1.0, None, "b"), (4.0, None, None), (None, None, "B")]
    encoding = OrdinalEncoding.fit(
        make_df(spark, schema, train_rows), ["size", "unknown"], ["kind"]
    )
    encoded_df = encoding.transform(
        make_df(spark, schema, [*train_rows, (None, 9.0, "new")]), ["size"]
    )
    assert {
        row.kind: (row.size, row.unknown, row.kind_code) for row in encoded_df.collect()
    } == {
        "B": (2.5, None, 0),
        None: (4.0, None, 1),
        "b": (1.0, None, 2),
        "new": (2.5, 9.0, -1),
    }


def test_approximate_profile_matches_exact_profile_within_tolerance(spark):
    id_str = col("id").cast("string")
    df = spark.range(0, 40_000, numPartitions=7).select(
        id_str.alias("unique"),
        when(col("id") % 12 == 0, id_str).alias("mostly_null"),
        when(col("id") % 3 == 0, "").otherwise(id_str).alias("often_empty"),
        when(col("id") % 2 == 0, "").alias("null_or_empty"),
    )
    exact_profile = {
        row["column_name"]: row for row in records(column_profile(df, df.columns))
    }
    for actual in records(approximate_column_profile(df, df.columns)):
        expected = exact_profile[actual["column_name"]]
        assert actual["n_filled"] == expected["n_filled"]
        assert actual["approx_top_share"] == pytest.approx(
            expected["top_share"], abs=0.005
        )


def test_drop_constant_columns_treats_null_as_distinct_value(spark):
    df = make_df(spark, "same int, gappy int, varied int", [(1, 1, 1), (1, None, 2)])
    assert drop_constant_columns(df).columns == ["gappy", "varied"]
