"""Tests that streams match batch results regardless of ordering, batching, replays and restarts."""

import shutil
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.errors import StreamingQueryException

from cashcycle.plans.cleaning.invoices import unusable_lines
from cashcycle.session import clone_session
from cashcycle.sources.book import read_order_book
from cashcycle.sources.schemas import INVOICE_KEY
from cashcycle.sources.snapshots import MissingInputError
from cashcycle.sources.tables import read_table
from cashcycle.sql import load_sql
from cashcycle.streaming import captures, client_history, lines, scoring
from cashcycle.streaming.tables import TriggerConfig, UpsertTable
from tests.support import (
    TINY_MODEL_SIZE,
    assert_same_records,
    assert_schema_and_unique_key,
    make_df,
    get_physical_plan,
    records,
    fetch_sql_records,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
HDFS_BACKED_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)

# Maps each reference SQL statement to its stream's (source table, start function, sink table).
STREAMS = {
    "stream_order_intake": (
        "order_screens",
        captures.start_order_intake,
        captures.order_status_table,
    ),
    "stream_clearing_match": (
        "erp_reports",
        captures.start_clearing_match,
        captures.clearing_match_table,
    ),
    "merge_invoice_lines": (
        "invoice_lines",
        lines.start_invoice_merge,
        lines.invoice_table,
    ),
    "stream_clearing_coverage": (
        "invoice_lines",
        lines.start_clearing_coverage,
        lines.coverage_table,
    ),
    "stream_client_history": (
        "invoices",
        client_history.start_client_history,
        client_history.client_history_table,
    ),
}


@pytest.fixture
def stream_in(awkward_dir, tmp_path, monkeypatch):
    """Stream a table as three files, failing and restarting after the second batch is upserted."""
    input_dir = tmp_path / "inbox"
    original_upsert = UpsertTable.upsert

    def upsert_then_fail(table, changes, batch_id):
        original_upsert(table, changes, batch_id)
        if batch_id == 1:
            raise ConnectionError

    def write_input_file(table_name, file_index):
        rows = pyarrow.parquet.read_table(f"{awkward_dir}/{table_name}.parquet")
        chunk = rows.take(list(range(file_index, len(rows), 3)))
        pyarrow.parquet.write_table(
            chunk, input_dir / f"{table_name}.parquet" / f"{file_index}.parquet"
        )

    def run_with_restart(table_name, start_query):
        (input_dir / f"{table_name}.parquet").mkdir(parents=True)
        shutil.copy(Path(awkward_dir, "sales_orders.parquet"), input_dir)
        write_input_file(table_name, 0)
        write_input_file(table_name, 1)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(UpsertTable, "upsert", upsert_then_fail)
            start_query(str(input_dir)).awaitTermination()
        write_input_file(table_name, 2)
        start_query(str(input_dir)).awaitTermination()

    return run_with_restart


@pytest.mark.parametrize("statement", STREAMS)
def test_restarted_stream_matches_reference_sql(
    spark, awkward_dir, output_dir, stream_in, statement
):
    source_name, start_query, get_sink_table = STREAMS[statement]
    stream_in(
        source_name,
        lambda input_dir: start_query(spark, input_dir, output_dir, ONE_FILE_PER_BATCH),
    )
    expected = fetch_sql_records(awkward_dir, load_sql(statement))
    assert_same_records(
        records(get_sink_table(spark, output_dir).read().select(*expected[0])), expected
    )


def test_single_file_stream_matches_batch_result(spark, small_dir):
    expected = fetch_sql_records(small_dir, load_sql("merge_invoice_lines"))
    assert_same_records(records(lines.stream_invoice_merge(spark, small_dir)), expected)


def test_stream_with_trigger_interval_stays_active(spark, small_dir, output_dir):
    query = lines.start_clearing_coverage(
        spark, small_dir, output_dir, TriggerConfig(interval="1 second")
    )
    try:
        query.processAllAvailable()
        assert (
            query.isActive
            and not lines.coverage_table(spark, output_dir).read().isEmpty()
        )
    finally:
        query.stop()


def test_rejected_lines_are_quarantined_once(spark, awkward_dir, output_dir, stream_in):
    start_query = lines.start_line_quarantine
    stream_in(
        "invoice_lines",
        lambda input_dir: start_query(spark, input_dir, output_dir, ONE_FILE_PER_BATCH),
    )
    quarantined_df = lines.rejected_line_table(spark, output_dir).read()
    expected_df = unusable_lines(read_table(spark, awkward_dir, "invoice_lines"))
    assert_same_records(records(quarantined_df), records(expected_df))


def test_streaming_scores_match_batch_scores_from_saved_model(
    spark, awkward_dir, output_dir, stream_in
):
    model_dir = f"{output_dir}/model"
    start_query = scoring.start_clearing_scoring
    with pytest.raises(MissingInputError):
        scoring.load_scoring_model(spark, model_dir)
    scoring.run_scoring_model_fit(spark, awkward_dir, model_dir, TINY_MODEL_SIZE)
    stream_in(
        "invoices",
        lambda input_dir: start_query(
            spark, input_dir, output_dir, model_dir, ONE_FILE_PER_BATCH
        ),
    )

    orders, invoices = read_order_book(spark, awkward_dir)
    model = scoring.load_scoring_model(spark, model_dir)
    stream_scores = records(scoring.prediction_table(spark, output_dir).read())
    assert_same_records(
        stream_scores, records(scoring.score_open_invoices(invoices, orders, model))
    )
    open_invoices = invoices.filter(
        "invoice_date IS NOT NULL AND clearing_date IS NULL"
    )
    assert len(stream_scores) == open_invoices.count()
    for row in stream_scores:
        time_to_clear = row["predicted_clearing_date"] - row["invoice_date"]
        assert time_to_clear.days == round(row["predicted_days"]) >= 0


def test_compaction_keeps_latest_rows_and_drops_old_snapshots(spark, output_dir):
    table = UpsertTable(spark, output_dir, ["key"], compact_every=2)
    for batch_id, changes in enumerate(
        [[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)]]
    ):
        table.upsert(make_df(spark, "key string, value int", changes), batch_id)
    table.upsert(make_df(spark, "key string, value int", [("b", 99)]), batch_id=3)
    assert sorted(table.read().collect()) == [("a", 2), ("b", 4), ("c", 3)]
    assert len({Path(path).parent for path in table.read().inputFiles()}) == 2
    with pytest.raises(RuntimeError, match="later batches"):
        table.upsert(make_df(spark, "key string, value int", []), batch_id=0)


@pytest.mark.parametrize("chosen", [None, HDFS_BACKED_PROVIDER])
def test_state_store_defaults_to_rocksdb_unless_configured(
    spark, small_dir, output_dir, chosen
):
    session = clone_session(spark, {STATE_STORE_PROVIDER_KEY: HDFS_BACKED_PROVIDER})
    if not chosen:
        session.conf.unset(STATE_STORE_PROVIDER_KEY)
    query = lines.start_clearing_coverage(session, small_dir, output_dir)
    query.awaitTermination()
    assert ("rocksdb" in str(query.lastProgress["stateOperators"])) == (chosen is None)
    assert session.conf.get(STATE_STORE_PROVIDER_KEY, None) == chosen


def test_key_filter_is_applied_before_shuffle(spark, output_dir):
    table = UpsertTable(spark, output_dir, ["key"])
    for batch_id in range(2):
        table.upsert(
            make_df(spark, "key string, value int", [("a", batch_id), ("b", 9)]),
            batch_id,
        )
    filtered_df = table.read(only=make_df(spark, "key string", [("a",)]))
    assert get_physical_plan(filtered_df).index(
        "Exchange hashpartitioning"
    ) < get_physical_plan(filtered_df).index("LeftSemi")
    assert filtered_df.collect() == [("a", 1)]


def test_scoring_query_predicts_clearing_date_for_every_open_invoice(spark, small_dir):
    schema = """sales_order_id string, invoice_num string, invoice_date date,
        predicted_days double, predicted_clearing_date date"""
    scores = assert_schema_and_unique_key(
        scoring.stream_clearing_scoring(spark, small_dir), schema, INVOICE_KEY
    )
    open_invoices_sql = (
        "FROM invoices WHERE invoice_date IS NOT NULL AND clearing_date IS NULL"
    )
    assert len(scores) == len(fetch_sql_records(small_dir, open_invoices_sql))
    assert (scores.predicted_clearing_date >= scores.invoice_date).all()
