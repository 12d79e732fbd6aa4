"""Predict clearing dates for incoming invoices using a saved model.

Features come only from the invoice and its order's conditions, not from the order's other invoices,
so predictions do not depend on arrival order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cashcycle.functions.dates import add_rounded_days
from cashcycle.models.bundles import Bundle
from cashcycle.models.learners import DECLARED, ModelSize
from cashcycle.plans.forecast.delay_models import DEFAULT_MODEL, DelayModel
from cashcycle.plans.training.clearing_inputs import (
    describe_invoices,
    order_conditions,
    store_inputs,
)
from cashcycle.runtime import materialize, create_scratch_dir
from cashcycle.sources.book import delay_days, read_order_book, read_orders
from cashcycle.sources.schemas import (
    DATE,
    DOUBLE,
    INVOICE_KEY,
    ORDER_ID,
    TEXT,
    schema_of,
)
from cashcycle.sources.snapshots import (
    MissingInputError,
    Snapshot,
    get_latest_snapshot,
    publish,
)
from cashcycle.sources.tables import create_empty_table, stream_table
from cashcycle.streaming.tables import AVAILABLE_NOW, TriggerConfig, UpsertTable

PREDICTIONS = schema_of(
    sales_order_id=TEXT,
    invoice_num=TEXT,
    invoice_date=DATE,
    predicted_days=DOUBLE,
    predicted_clearing_date=DATE,
)


def run_scoring_model_fit(
    spark: SparkSession, input_dir: str, output_dir: str, size: ModelSize = DECLARED
) -> Snapshot | None:
    """Fit the model on all known delays and publish it. Return ``None`` if no delay is known."""
    orders, invoices = read_order_book(spark, input_dir)
    training_data = describe_invoices(
        invoices.filter(delay_days() >= 0), order_conditions(orders)
    )
    model = DelayModel.fit(store_inputs(training_data), DEFAULT_MODEL, size)
    if model is None:
        return None
    with publish(spark, output_dir) as output:
        Bundle(model.encoder, {"predicted_days": model.scorer}).save(output.location)
    return output


def load_scoring_model(spark: SparkSession, model_dir: str) -> DelayModel:
    """Load the latest model published to ``model_dir`` by :func:`run_scoring_model_fit`."""
    snapshot = get_latest_snapshot(spark, model_dir)
    if snapshot is None:
        raise MissingInputError(f"There is no scoring model in {model_dir}.")
    bundle = Bundle.load(snapshot.location)
    return DelayModel(bundle.encoder, bundle.models["predicted_days"])


def score_open_invoices(
    invoices: DataFrame, orders: DataFrame, model: DelayModel
) -> DataFrame:
    """Predict the delay and clearing date of each dated invoice that has not cleared."""
    open_invoices = invoices.filter(
        "invoice_date IS NOT NULL AND clearing_date IS NULL"
    )
    # Filter to the referenced orders first to avoid parsing and shuffling the rest.
    order_ids = materialize(open_invoices.select(ORDER_ID).distinct())
    matched_orders = orders.join(order_ids, ORDER_ID, "left_semi")
    inputs = store_inputs(
        describe_invoices(open_invoices, order_conditions(matched_orders))
    )
    return model.predict(inputs, [*INVOICE_KEY, "invoice_date"]).withColumn(
        "predicted_clearing_date", add_rounded_days("invoice_date", "predicted_days")
    )


def prediction_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    """Return the sink table for :func:`start_clearing_scoring`."""
    return UpsertTable(spark, f"{output_dir}/predictions", INVOICE_KEY)


def start_clearing_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Score the ``invoices`` stream with the saved model, reloading orders every micro-batch."""
    model = load_scoring_model(spark, model_dir)
    return prediction_table(spark, output_dir).follow(
        stream_table(spark, input_dir, "invoices", pace.files_per_batch),
        pace,
        lambda batch: score_open_invoices(batch, read_orders(spark, input_dir), model),
    )


def stream_clearing_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then score the invoice stream. Return no rows if no model is fitted."""
    output_dir = create_scratch_dir(spark)
    model_dir = f"{output_dir}/model"
    if run_scoring_model_fit(spark, data_dir, model_dir) is None:
        return create_empty_table(spark, PREDICTIONS)
    start_clearing_scoring(spark, data_dir, output_dir, model_dir).awaitTermination()
    return prediction_table(spark, output_dir).read()
