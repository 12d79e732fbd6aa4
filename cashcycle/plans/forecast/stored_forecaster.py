"""Fit a schedule forecaster once, store it, and score new orders with it in later runs.

The forecaster reads an order's own columns and nothing else. Scoring therefore needs no invoices,
and an order's prediction does not depend on which other orders are scored with it.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cashcycle.models.bundles import Bundle
from cashcycle.models.learners import DECLARED, ModelSize
from cashcycle.operators.reshaping import union_all
from cashcycle.operators.splits import TEST, TRAIN
from cashcycle.plans.forecast.invoice_attributes import (
    AttributeModels,
    predict_schedule,
)
from cashcycle.plans.forecast.invoice_counts import fit_count_model, predict_counts
from cashcycle.plans.training.schedule_inputs import (
    LabelledInvoices,
    ScheduleInputs,
    used_columns,
)
from cashcycle.plans.training.schedule_labels import (
    CRM_ERP,
    FEATURE_SETS,
    FeatureSet,
    order_anchors,
)
from cashcycle.runtime import run_concurrently, materialize, create_scratch_dir
from cashcycle.sources.book import (
    OrderBook,
    read_order_book,
    read_orders,
    add_missing_columns,
)
from cashcycle.sources.filesystem import Location
from cashcycle.sources.schemas import DATE, INT, MONEY, ORDER_ID, TEXT, schema_of
from cashcycle.sources.snapshots import (
    MissingInputError,
    Snapshot,
    get_latest_snapshot,
    publish,
    to_report_section,
)
from cashcycle.sources.tables import (
    SchemaMismatchError,
    create_empty_table,
    read_validated,
)

SCORED_SCHEDULE = schema_of(
    sales_order_id=TEXT,
    invoice_sequence=INT,
    predicted_count=INT,
    predicted_type=TEXT,
    predicted_date=DATE,
    predicted_amount=MONEY,
)

_METADATA_FILE = "forecaster.json"
_BUNDLES = ("counts", "attributes")


@dataclass(frozen=True)
class ScheduleForecaster:
    """The invoice count model and the best date, amount and type models for a feature set.

    ``order_columns`` lists the required input columns, and ``best_models`` holds the name and
    holdout metrics of each selected model.
    """

    feature_set: FeatureSet
    order_columns: list[str]
    best_models: dict[str, dict]
    counts: Bundle
    attributes: Bundle

    @classmethod
    def fit(
        cls,
        book: OrderBook,
        feature_set: FeatureSet = CRM_ERP,
        size: ModelSize = DECLARED,
    ) -> ScheduleForecaster | None:
        """Fit the schedule forecast models, or return None if no training invoice is usable."""
        feature_set = feature_set.settled(book.orders)
        invoices = LabelledInvoices.build(book, feature_set)
        attribute_models, count_model, order_columns = run_concurrently(
            book.orders.sparkSession,
            partial(AttributeModels.fit, invoices, size),
            partial(
                fit_count_model,
                invoices.inputs.orders,
                invoices.inputs.order_features,
                size,
            ),
            partial(used_columns, book.orders, feature_set),
        )
        if attribute_models is None:
            return None
        best_models = to_report_section(
            attribute_models.leaderboard.filter("is_best").drop("is_best"),
            by="attribute",
        )
        return cls(
            feature_set,
            order_columns,
            best_models,
            count_model,
            attribute_models.best(),
        )

    def predict(self, orders: DataFrame) -> DataFrame:
        """Return one row per predicted invoice, or a sequence 0 row for an order with none.

        Nulls are imputed with the training fill values; unseen categories are treated as average.
        """
        if missing_columns := [
            name for name in self.order_columns if name not in orders.columns
        ]:
            raise SchemaMismatchError(
                f"The forecaster needs the columns {', '.join(missing_columns)}."
            )
        input_orders = add_missing_columns(
            orders.select(*self.order_columns), "sales_orders"
        )
        inputs = ScheduleInputs.unlabelled(input_orders, self.feature_set).stored()
        predicted_counts = materialize(predict_counts(self.counts, inputs.orders))
        invoices = predict_schedule(
            inputs, predicted_counts, self.attributes, "predicted_count"
        )
        unbilled = predicted_counts.filter("predicted_count = 0").select(
            ORDER_ID, "predicted_count"
        )
        predictions = union_all(
            [invoices, unbilled.withColumn("invoice_sequence", lit(0))]
        )
        return predictions.select(*SCORED_SCHEDULE.names)

    def save(self, folder: Location) -> None:
        save_tasks = [
            partial(getattr(self, name).save, folder / name) for name in _BUNDLES
        ]
        run_concurrently(folder.spark, *save_tasks)
        metadata = {
            name: value for name, value in vars(self).items() if name not in _BUNDLES
        }
        (folder / _METADATA_FILE).write_text(
            json.dumps(metadata, indent=2, default=asdict)
        )

    @classmethod
    def load(cls, folder: Location) -> ScheduleForecaster:
        metadata = json.loads((folder / _METADATA_FILE).read_text())
        load_tasks = [partial(Bundle.load, folder / name) for name in _BUNDLES]
        bundles = dict(zip(_BUNDLES, run_concurrently(folder.spark, *load_tasks)))
        return cls(
            **metadata
            | {"feature_set": FeatureSet(**metadata["feature_set"])}
            | bundles
        )


def load_forecaster(spark: SparkSession, model_dir: str) -> ScheduleForecaster:
    """Load the latest forecaster published to ``model_dir`` by :func:`run_forecaster_fit`."""
    snapshot = get_latest_snapshot(spark, model_dir)
    if snapshot is None or not (snapshot.location / _METADATA_FILE).exists():
        raise MissingInputError(f"There is no schedule forecaster in {model_dir}.")
    return ScheduleForecaster.load(snapshot.location)


def run_forecaster_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    feature_set: str = CRM_ERP.name,
    size: ModelSize = DECLARED,
    split: str | None = None,
) -> Snapshot | None:
    """Fit a schedule forecaster and publish it; nothing if there is no invoice to learn from.

    With the ``split`` ``train``, the latest fifth of the orders is left out, to be scored later.
    """
    orders, invoices = read_order_book(spark, input_dir)
    resolved_features = FEATURE_SETS[feature_set].settled(orders)
    forecaster = ScheduleForecaster.fit(
        OrderBook(_filter_by_split(orders, resolved_features, split), invoices),
        resolved_features,
        size,
    )
    if forecaster is None:
        return None
    with publish(spark, output_dir) as output:
        forecaster.save(output.location)
    return output


def run_schedule_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model_dir: str,
    split: str | None = None,
) -> Snapshot:
    """Score ``sales_orders`` with a saved forecaster and publish ``predicted_invoices``.

    If ``split`` is ``test``, only the most recent 20% of orders are scored.
    """
    forecaster = load_forecaster(spark, model_dir)
    read_validated(spark, input_dir, "sales_orders", required=forecaster.order_columns)
    orders = _filter_by_split(
        read_orders(spark, input_dir), forecaster.feature_set, split
    )
    with publish(spark, output_dir) as output:
        output.write("predicted_invoices", forecaster.predict(orders))
        output.write_report(
            {"model_dir": model_dir, "best_models": forecaster.best_models}
        )
    return output


def stored_schedule_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a forecaster on the training split, then predict invoices for the test split."""
    model_dir = create_scratch_dir(spark)
    output_dir = create_scratch_dir(spark)
    if run_forecaster_fit(spark, data_dir, model_dir, split=TRAIN) is None:
        return create_empty_table(spark, SCORED_SCHEDULE)
    output = run_schedule_scoring(spark, data_dir, output_dir, model_dir, split=TEST)
    return output.read("predicted_invoices")


def _filter_by_split(
    orders: DataFrame, feature_set: FeatureSet, split: str | None
) -> DataFrame:
    return (
        orders.filter(order_anchors(orders, feature_set)["split"] == split)
        if split
        else orders
    )
