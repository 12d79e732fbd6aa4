"""Measure the share of total forecast error contributed by the largest residuals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from cashcycle.plans.evaluation import clearing_residuals as clearing
from cashcycle.plans.evaluation import schedule_residuals as schedule
from cashcycle.plans.evaluation.residuals import top_error_shares
from cashcycle.sources.schemas import FEATURE_SET, INVOICE_KEY, SLOT_KEY
from cashcycle.sources.tables import read_table


def top_error_concentration(
    spark: SparkSession, data_dir: str, model: str = clearing.MAIN_MODEL
) -> DataFrame:
    """Return the regime distribution and error share of the top-N payment and schedule errors."""
    payments = clearing.saved_residuals(spark, data_dir, model)
    payments = payments.withColumn("forecast", lit("clearing"))
    schedules = read_table(spark, data_dir, "schedule_holdout")
    schedules = schedule.schedule_residuals(schedules).withColumn(
        "forecast", concat(lit("schedule_"), FEATURE_SET)
    )
    return top_error_shares(
        payments, "forecast", INVOICE_KEY, clearing.TOP_SIZES
    ).unionByName(top_error_shares(schedules, "forecast", SLOT_KEY, schedule.TOP_SIZES))
