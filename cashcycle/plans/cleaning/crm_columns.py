"""Identify CRM columns that are uninformative or leak the outcome of a bid."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list

from cashcycle.operators.profiling import approximate_column_profile, column_profile
from cashcycle.runtime import create_scratch_dir
from cashcycle.sources.snapshots import Snapshot, publish
from cashcycle.sources.tables import read_table

DOMINANT_SHARE = 0.9

# Internal codes and administrative bid fields, dropped regardless of their values.
ALWAYS_DROPPED = (
    "booking_are",
    "awarded_to_epc",
    "user_country",
    "ifa_number",
    "opportunity_id",
    "bid_submission_date",
    "bid_validity",
)


def profile_crm_columns(opportunities: DataFrame) -> DataFrame:
    """Compute the exact profile of every column except ``row_no``, with an ``is_dropped`` flag."""
    name = col("column_name")
    is_near_constant = (col("top_share") > DOMINANT_SHARE).eqNullSafe(True)
    profile = column_profile(opportunities, _content_columns(opportunities))
    return profile.withColumn(
        "is_dropped",
        is_near_constant | name.contains("winner") | name.isin(*ALWAYS_DROPPED),
    )


def drop_list(profile: DataFrame, protected_columns: Collection[str] = ()) -> list[str]:
    """Return the sorted names of columns flagged ``is_dropped``, excluding protected columns."""
    flagged_columns = (
        profile.filter("is_dropped").agg(collect_list("column_name")).first()[0]
    )
    return sorted(name for name in flagged_columns if name not in protected_columns)


def run_crm_pruning(spark: SparkSession, input_dir: str, output_dir: str) -> Snapshot:
    """Publish the ``column_profile``, the ``drop_list`` report and the pruned ``opportunities``."""
    opportunities = read_table(spark, input_dir, "opportunities")
    with publish(spark, output_dir) as output:
        columns_to_drop = drop_list(
            output.write("column_profile", profile_crm_columns(opportunities))
        )
        output.write_report({"dropped_columns": columns_to_drop}, "drop_list")
        output.write("opportunities", opportunities.drop(*columns_to_drop))
    return output


def crm_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CRM column's completeness, top value share and whether pruning drops it."""
    output = run_crm_pruning(spark, data_dir, create_scratch_dir(spark))
    return output.read("column_profile").drop("data_type")


def approx_dominant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag near-constant CRM columns using a sketch, which is cheaper than exact value counts."""
    opportunities = read_table(spark, data_dir, "opportunities")
    profile = approximate_column_profile(opportunities, _content_columns(opportunities))
    is_dominant = (col("approx_top_share") > DOMINANT_SHARE).eqNullSafe(True)
    return profile.drop("data_type").withColumn("is_dominant", is_dominant)


def _content_columns(opportunities: DataFrame) -> list[str]:
    return [name for name in opportunities.columns if name != "row_no"]
