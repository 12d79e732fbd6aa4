"""Tests for snapshots, file formats and scratch directories."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from cashcycle.runtime import (
    run_concurrently,
    materialize,
    create_scratch_dir,
    scratch_scope,
    get_shared_dir,
)
from cashcycle.session import clone_session, temporary_setting
from cashcycle.sources.filesystem import Location
from cashcycle.sources.formats import read_files, write_files
from cashcycle.sources.snapshots import MissingInputError, get_latest_snapshot, publish
from cashcycle.sources.tables import SchemaMismatchError, read_table, read_validated
from tests.support import assert_same_records, make_df, records

INVOICES = [
    (
        "007",
        "1e5",
        ' "odd", \\ ñ€\0\r\nline ',
        date(1900, 1, 1),
        Decimal("-0.10"),
        None,
    ),
    ("K1", "NA", None, None, Decimal("9999999999999999.99"), date(2100, 12, 31)),
]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
@pytest.mark.parametrize("partition_by", [[], ["sales_order_id"]])
def test_table_write_read_round_trip(spark, output_dir, file_format, partition_by):
    df = make_df(spark, "invoices", INVOICES)
    with publish(spark, output_dir) as output:
        output.write_all(
            {"invoices": df, "nothing": df.limit(0)}, file_format, partition_by
        )
    assert_same_records(records(read_table(spark, output_dir, "invoices")), records(df))
    assert read_table(spark, output_dir, "nothing").dtypes == df.dtypes


def test_rerun_replaces_output_unless_interrupted(spark, output_dir):
    def publish_rows(n_rows, interrupt=False):
        with publish(spark, output_dir) as output:
            output.write("numbers", spark.range(n_rows))
            output.write_report({"n_rows": n_rows})
            if interrupt:
                raise KeyboardInterrupt

    publish_rows(5)
    with pytest.raises(KeyboardInterrupt):
        publish_rows(9, interrupt=True)
    assert read_table(spark, output_dir, "numbers").count() == 5
    publish_rows(2)
    assert read_table(spark, output_dir, "numbers").count() == 2
    assert get_latest_snapshot(spark, output_dir).read_report() == {"n_rows": 2}


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no table invoices"):
        read_table(spark, str(tmp_path), "invoices")


def test_schema_validation_reports_all_mismatched_columns(spark, tmp_path):
    df = make_df(spark, "invoices", INVOICES).drop("invoice_type")
    df.withColumn("amount", lit("1")).write.parquet(str(tmp_path / "invoices.parquet"))
    with pytest.raises(
        SchemaMismatchError, match="invoice_type is missing; amount is string"
    ):
        read_validated(spark, str(tmp_path), "invoices")


def test_materialize_writes_to_shared_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        Path(get_shared_dir(spark)).name in path
        for path in materialized_df.inputFiles()
    )


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(1).count) == [2, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_csv_columns_are_matched_by_header_and_use_declared_types(spark, tmp_path):
    (tmp_path / "invoices.csv").write_text(
        "amount,note,sales_order_id\n1.50,3E60,007\n"
    )
    assert records(read_table(spark, str(tmp_path), "invoices")) == [
        {"amount": Decimal("1.50"), "note": "3E60", "sales_order_id": "007"}
    ]


@pytest.mark.parametrize(("note", "is_split"), [('a "b", c', True), ("a\nb", False)])
def test_large_csv_is_split_unless_multiline(spark, output_dir, note, is_split):
    df = make_df(spark, "id int, note string", [(n, note) for n in range(2_000)])
    write_files(df.coalesce(1), output_dir, "csv")
    with temporary_setting(spark, "spark.sql.files.maxPartitionBytes", "4096"):
        loaded_df = read_files(spark, output_dir, "csv", df.schema)
        assert (
            loaded_df.select(spark_partition_id()).distinct().count() > 1
        ) == is_split
        assert_same_records(records(loaded_df), records(df))


def test_scratch_scope_removes_only_its_own_dirs(spark, tmp_path):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope():
        inner_dirs = [
            create_scratch_dir(spark),
            *run_concurrently(spark, lambda: create_scratch_dir(spark)),
        ]
    Location(spark, str(tmp_path)).remove_temporary_folder()
    assert Location(spark, outer_dir).exists() and tmp_path.exists()
    assert not any(Location(spark, path).exists() for path in inner_dirs)


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    key = "spark.sql.legacy.javaCharsets"
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "3"):
        cloned_session = clone_session(spark, {key: "true"})
    assert (cloned_session.conf.get(key), spark.conf.get(key)) == ("true", "false")
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
