"""Labels and splits for the schedule models: invoice counts per order and per-invoice targets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit, signum

from cashcycle.functions.documents import clean_invoice_type
from cashcycle.functions.money import ratio
from cashcycle.models.targets import (
    LogTransform,
    LogRatioTransform,
    ShiftedLogTransform,
    SignedLogTransform,
)
from cashcycle.operators.encoding import OrdinalEncoding
from cashcycle.operators.reshaping import stack
from cashcycle.operators.splits import is_train, temporal_split
from cashcycle.plans.features.orders import CRM_ERP_SIZE, CRM_SIZE, order_size
from cashcycle.plans.features.positions import with_invoice_sequence
from cashcycle.runtime import run_concurrently, run_concurrently_by_name, materialize
from cashcycle.sources.book import join_orders, read_order_book, read_orders
from cashcycle.sources.schemas import FEATURE_SET, INVOICE_KEY, ORDER_ID


@dataclass(frozen=True)
class FeatureSet:
    """The data available at prediction time: the opportunity alone, or with the booked order."""

    name: str
    uses_erp: bool
    reference_dates: Sequence[str]
    size_values: Sequence[str]

    def settled(self, orders: DataFrame) -> FeatureSet:
        """Return this feature set with one reference date: the first with any non-null value.

        Using one column for the whole table keeps date offsets comparable.
        """
        if len(self.reference_dates) == 1:
            return self
        populated_columns = (
            name for name in self.reference_dates if _has_non_null_values(orders, name)
        )
        return replace(
            self, reference_dates=(next(populated_columns, self.reference_dates[0]),)
        )

    def yardsticks(self) -> dict[str, Column]:
        """Return the reference date for date offsets and the order size for amount ratios.

        Requires a single reference date; see :meth:`settled`.
        """
        (date_column,) = self.reference_dates
        return {
            "reference_date": col(date_column),
            "order_size": order_size(self.size_values),
        }


CRM_ONLY = FeatureSet(
    "crm_only", False, ("created_date", "close_date", "so_date"), CRM_SIZE
)
CRM_ERP = FeatureSet(
    "crm_erp", True, ("so_date", "created_date", "close_date"), CRM_ERP_SIZE
)
FEATURE_SETS = {feature_set.name: feature_set for feature_set in (CRM_ONLY, CRM_ERP)}


def order_anchors(orders: DataFrame, feature_set: FeatureSet) -> dict[str, Column]:
    """Return the reference columns used to compute an order's labels, plus its ``split``."""
    resolved_set = feature_set.settled(orders)
    split = temporal_split(orders, resolved_set.reference_dates[0], [ORDER_ID])
    return resolved_set.yardsticks() | {"split": split}


def with_invoice_counts(orders: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``n_invoices``, which is 0 for orders with no invoices."""
    counts = invoices.groupBy(ORDER_ID).agg(count("*").alias("n_invoices"))
    return orders.join(counts, ORDER_ID, "left").fillna({"n_invoices": 0})


def label_invoices(invoices: DataFrame, orders_with_anchors: DataFrame) -> DataFrame:
    """Inner join invoices to their orders and add date, amount and type labels.

    Invoices inherit their order's split, so no order is in both the training and holdout sets.
    """
    invoice_labels = {
        "invoice_type": clean_invoice_type(col("invoice_type")),
        "amount_abs": F.abs("amount"),
        "amount_sign": signum("amount").cast("int"),
    }
    invoices = invoices.withColumns(invoice_labels).drop("amount", "clearing_date")
    offset = datediff("invoice_date", "reference_date")
    return join_orders(invoices, orders_with_anchors, "inner").withColumns(
        {
            "days_to_invoice": offset,
            "amount_ratio": ratio("amount_abs", "order_size"),
            "is_trainable": offset.isNotNull() & isnotnull("invoice_type"),
        }
    )


def order_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's invoice count and split per feature set, holding out the latest 20%."""
    orders, invoices = read_order_book(spark, data_dir)
    orders_with_counts = with_invoice_counts(orders, invoices)
    stacked_df = stack(
        orders_with_counts,
        [ORDER_ID, "n_invoices"],
        FEATURE_SET,
        _anchors_by_feature_set(orders),
    )
    return stacked_df.select(
        FEATURE_SET, ORDER_ID, "reference_date", "split", "n_invoices"
    )


def invoice_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's sequence number, labels and split per feature set."""
    orders, invoices = read_order_book(spark, data_dir)
    anchors, sequenced_invoices = run_concurrently(
        spark,
        partial(_anchors_by_feature_set, orders),
        partial(with_invoice_sequence, invoices),
    )
    return label_invoices(
        sequenced_invoices, stack(orders, [ORDER_ID], FEATURE_SET, anchors)
    ).select(
        FEATURE_SET,
        *INVOICE_KEY,
        "split",
        "invoice_sequence",
        "invoice_type",
        "days_to_invoice",
        "amount_abs",
        "amount_sign",
        "amount_ratio",
        "is_trainable",
    )


def target_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transformed date and amount labels, with parameters fitted on the training invoices.

    The transforms and their inverses are defined in :mod:`cashcycle.models.targets`.
    """
    orders, invoices = read_order_book(spark, data_dir)
    anchors = order_anchors(orders, CRM_ERP)
    labelled_df = label_invoices(
        invoices, orders.withColumns(anchors).select(ORDER_ID, *anchors)
    )
    required_columns = [
        *INVOICE_KEY,
        "split",
        "days_to_invoice",
        "amount_abs",
        "order_size",
    ]
    df = materialize(labelled_df.filter("is_trainable").select(*required_columns))
    shifted_log, log_ratio = run_concurrently(
        spark,
        partial(ShiftedLogTransform("days_to_invoice").fitted, df.filter(is_train())),
        partial(
            LogRatioTransform("amount_abs", "order_size").fitted, df.filter(is_train())
        ),
    )
    return df.select(
        *INVOICE_KEY,
        "split",
        lit(shifted_log.shift).alias("day_shift"),
        shifted_log.forward().alias("shifted_log"),
        SignedLogTransform("days_to_invoice").forward().alias("signed_log"),
        LogTransform("amount_abs").forward().alias("log_amount"),
        log_ratio.forward().alias("log_ratio"),
        log_ratio.scale().alias("ratio_scale"),
    )


def impute_and_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and encode all orders using medians and category codes from the training split."""
    numeric = ["net_value", "amount", "expected_revenue"]
    categorical = [
        "client_number",
        "terms_of_payment",
        "product_type",
        "opportunity_owner",
    ]
    orders = read_orders(spark, data_dir)
    orders = orders.withColumn("split", temporal_split(orders, "so_date", [ORDER_ID]))
    encoding = OrdinalEncoding.fit(orders.filter(is_train()), numeric, categorical)
    code_columns = [f"{name}_code" for name in categorical]
    return encoding.transform(orders, [ORDER_ID]).select(
        ORDER_ID, "split", *numeric, *code_columns
    )


def _has_non_null_values(df: DataFrame, column: str) -> bool:
    return not df.filter(col(column).isNotNull()).isEmpty()


def _anchors_by_feature_set(orders: DataFrame) -> dict[str, dict[str, Column]]:
    tasks = {
        name: partial(order_anchors, orders, feature_set)
        for name, feature_set in FEATURE_SETS.items()
    }
    return run_concurrently_by_name(orders.sparkSession, tasks)
