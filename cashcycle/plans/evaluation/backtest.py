"""Backtest invoice schedule forecasts on the monthly billing totals used for planning."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    expr,
    greatest,
    least,
    lit,
    rint,
    trunc,
    unix_date,
    when,
)

from cashcycle.functions.dates import FIRST_YEAR, LAST_YEAR
from cashcycle.operators.reshaping import stack
from cashcycle.plans.features.cash import with_cash_semantics
from cashcycle.sources.schemas import FEATURE_SET
from cashcycle.sources.tables import read_table


def compare_monthly_billing(holdout: DataFrame) -> DataFrame:
    """Aggregate actual and predicted invoice counts and amounts by feature set, side and month.

    Predictions are assigned a side by predicted type and a month by predicted date, so the totals
    reflect type, date and amount errors. ``running_count_gap`` is the cumulative predicted minus
    actual invoice count through each month.
    """
    actual_day = unix_date("invoice_date").cast("double")
    reference_day = actual_day - col("target_days_to_invoice")
    predicted_day = reference_day + rint("predicted_days_to_invoice")
    views = {
        "actual": _billing_columns("invoice_type", actual_day, "target_amount_abs"),
        "predicted": _billing_columns(
            "predicted_invoice_type", predicted_day, "predicted_amount_abs"
        ),
    }
    aggregations = []
    for view in views:
        in_view = col("view") == view
        amount = F.sum(when(in_view, col("amount")).otherwise(0.0))
        aggregations += [
            count_if(in_view).alias(f"n_{view}"),
            amount.alias(f"{view}_amount"),
        ]
    side = when(col("is_sales"), "sales").when(col("is_purchase"), "purchase")
    # Window partition size is bounded by the number of months in the supported date range.
    cumulative_window = Window.partitionBy(FEATURE_SET, "side").orderBy("billing_month")
    return (
        with_cash_semantics(stack(holdout, [FEATURE_SET], "view", views))
        .groupBy(FEATURE_SET, side.otherwise("other").alias("side"), "billing_month")
        .agg(*aggregations)
        .withColumn(
            "running_count_gap",
            expr("sum(n_predicted - n_actual)").over(cumulative_window),
        )
    )


def monthly_billing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual monthly sales and purchases for each saved forecast."""
    return compare_monthly_billing(read_table(spark, data_dir, "schedule_holdout"))


def _billing_columns(
    type_column: str, epoch_day: Column, amount_column: str
) -> dict[str, Column]:
    """Build the type, month and amount columns, clamping dates to the supported year range."""
    date_bounds = date(FIRST_YEAR, 1, 1), date(LAST_YEAR, 12, 31)
    min_day, max_day = (unix_date(lit(bound)) for bound in date_bounds)
    clamped_date = date_from_unix_date(
        least(greatest(epoch_day, min_day), max_day).cast("int")
    )
    return {
        "invoice_type": col(type_column),
        "billing_month": trunc(clamped_date, "month"),
        "amount": col(amount_column),
    }
