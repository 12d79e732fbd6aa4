"""End-to-end pipeline: clean raw lines, build features and forecast missing clearing dates.

Each stage reads the previous stage's output and publishes to its own output subdirectory.
Completed stages record their provenance. On restart, a completed stage is reused if its input is
unchanged, and any incomplete or stale stage is rerun.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cashcycle.models.learners import DECLARED, ModelSize
from cashcycle.plans.cleaning.datasets import RAW_TABLES, run_cleaning
from cashcycle.plans.features.datasets import run_feature_build
from cashcycle.plans.forecast.clearing_dates import run_clearing_forecast
from cashcycle.plans.provenance import (
    BOOK_TABLES,
    current_output,
    describe_inputs,
    note_origin,
)
from cashcycle.runtime import create_scratch_dir, scratch_scope
from cashcycle.sources.schemas import INVOICE_KEY
from cashcycle.sources.snapshots import Snapshot

STAGES = ("clean", "features", "forecast")


def run_refresh(
    spark: SparkSession,
    input_dirs: str | Sequence[str],
    output_dir: str,
    stage: str | None = None,
    size: ModelSize = DECLARED,
    fall_back_to_terms: bool = False,
) -> Snapshot:
    """Refresh all stale stages, or force a rerun of only ``stage``. Return the last snapshot."""
    if stage not in (None, *STAGES):
        raise ValueError(f"The stage must be one of {', '.join(STAGES)}, not {stage}.")
    stage_dirs = {name: f"{output_dir.rstrip('/')}/{name}" for name in STAGES}
    forecast_settings = {"size": size, "fall_back_to_terms": fall_back_to_terms}
    stage_specs = {
        "clean": (run_cleaning, input_dirs, RAW_TABLES, {}),
        "features": (run_feature_build, stage_dirs["clean"], BOOK_TABLES, {}),
        "forecast": (
            run_clearing_forecast,
            stage_dirs["features"],
            BOOK_TABLES,
            forecast_settings,
        ),
    }
    for name in [stage] if stage else STAGES:
        job, source, tables, settings = stage_specs[name]
        provenance = f"{describe_inputs(spark, source, tables)}\n{settings!r}"
        snapshot = (
            None if stage else current_output(spark, stage_dirs[name], provenance)
        )
        if snapshot is None:
            with scratch_scope():
                snapshot = note_origin(
                    job(spark, source, stage_dirs[name], **settings), provenance
                )
    return snapshot


def order_to_cash_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned invoices with due date, cash amount and actual or forecast clearing date."""
    output = run_refresh(
        spark, data_dir, create_scratch_dir(spark), fall_back_to_terms=True
    )
    return output.read("invoices").select(
        *INVOICE_KEY,
        "invoice_type",
        "invoice_date",
        "amount",
        "due_date",
        "company_signed",
        "clearing_date",
        "was_forecast",
    )
