"""Run a job from the command line: ``python -m cashcycle JOB --input DIR --output DIR``."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cashcycle.catalog import all_queries, run_query
from cashcycle.models.learners import MODEL_SIZES
from cashcycle.operators.splits import TEST, TRAIN
from cashcycle.plans.book.audit import NegativeDelayError, run_delay_audit
from cashcycle.plans.book.upsert import run_book_upsert
from cashcycle.plans.cleaning.crm_columns import run_crm_pruning
from cashcycle.plans.cleaning.datasets import run_cleaning
from cashcycle.plans.cleaning.headers import run_empty_order_removal
from cashcycle.plans.cleaning.invoices import run_line_merge
from cashcycle.plans.cleaning.variants import run_variant_export
from cashcycle.plans.clearing_refresh import run_clearing_refresh
from cashcycle.plans.evaluation.clearing_residuals import run_clearing_residuals
from cashcycle.plans.evaluation.forecasters import run_forecaster_comparison
from cashcycle.plans.evaluation.schedule_residuals import run_schedule_residuals
from cashcycle.plans.features.datasets import run_feature_build
from cashcycle.plans.forecast.ablation import run_history_ablation
from cashcycle.plans.forecast.cash import run_order_cash_forecast
from cashcycle.plans.forecast.clearing_dates import (
    NoPaymentsError,
    run_clearing_forecast,
    run_median_completion,
)
from cashcycle.plans.forecast.cross_fitting import run_cross_fitted_forecast
from cashcycle.plans.forecast.date_regimes import run_date_regime_experiment
from cashcycle.plans.forecast.delay_trials import run_single_model_comparison
from cashcycle.plans.forecast.schedules import (
    run_schedule_forecast,
    run_stacked_forecast,
)
from cashcycle.plans.forecast.stored_forecaster import (
    run_forecaster_fit,
    run_schedule_scoring,
)
from cashcycle.plans.ingest.crm_import import run_crm_import
from cashcycle.plans.ingest.erp_load import run_erp_load
from cashcycle.plans.ingest.folder_load import run_folder_load
from cashcycle.plans.ingest.reports import LINE_KINDS, run_report_extract
from cashcycle.plans.ingest.tree_manifest import run_tree_manifest
from cashcycle.plans.refresh import STAGES, run_refresh
from cashcycle.plans.schedule_refresh import run_schedule_refresh
from cashcycle.plans.training.clearing_labels import run_clearing_split
from cashcycle.plans.training.schedule_labels import FEATURE_SETS
from cashcycle.session import build_session
from cashcycle.sources.snapshots import MissingInputError
from cashcycle.sources.tables import SchemaMismatchError
from cashcycle.streaming.captures import start_clearing_match, start_order_intake
from cashcycle.streaming.client_history import start_client_history
from cashcycle.streaming.lines import (
    start_clearing_coverage,
    start_invoice_merge,
    start_line_quarantine,
)
from cashcycle.streaming.scoring import run_scoring_model_fit, start_clearing_scoring
from cashcycle.streaming.tables import AVAILABLE_NOW, TriggerConfig

# Every job takes a SparkSession, an input and an output, followed by job-specific options.
JOBS: dict[str, Callable] = {
    "query": run_query,
    "load-erp": run_erp_load,
    "extract-reports": run_report_extract,
    "import-crm": run_crm_import,
    "list-folders": run_tree_manifest,
    "load-folders": run_folder_load,
    "remove-empty-orders": run_empty_order_removal,
    "prune-crm": run_crm_pruning,
    "merge-lines": run_line_merge,
    "clean": run_cleaning,
    "build-features": run_feature_build,
    "export-variants": run_variant_export,
    "upsert-book": run_book_upsert,
    "audit-delays": run_delay_audit,
    "split-invoices": run_clearing_split,
    "complete-with-median": run_median_completion,
    "compare-delay-models": run_single_model_comparison,
    "forecast-clearing": run_clearing_forecast,
    "ablate-history": run_history_ablation,
    "forecast-schedule": run_schedule_forecast,
    "cross-fit-schedule": run_cross_fitted_forecast,
    "forecast-stacked": run_stacked_forecast,
    "fit-forecaster": run_forecaster_fit,
    "score-orders": run_schedule_scoring,
    "try-date-regimes": run_date_regime_experiment,
    "forecast-cash": run_order_cash_forecast,
    "analyse-clearing": run_clearing_residuals,
    "analyse-schedules": run_schedule_residuals,
    "compare-forecasters": run_forecaster_comparison,
    "refresh": run_refresh,
    "refresh-clearing": run_clearing_refresh,
    "refresh-schedules": run_schedule_refresh,
    "fit-scoring-model": run_scoring_model_fit,
    "stream-orders": start_order_intake,
    "stream-clearings": start_clearing_match,
    "stream-invoices": start_invoice_merge,
    "stream-rejected-lines": start_line_quarantine,
    "stream-coverage": start_clearing_coverage,
    "stream-client-history": start_client_history,
    "stream-scores": start_clearing_scoring,
}

# argparse settings for each option. A job exposes an option if it has a parameter of that name.
_OPTIONS: dict[str, dict[str, Any]] = {
    "name": {
        "choices": all_queries(),
        "required": True,
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "size": {"choices": MODEL_SIZES, "help": "size of the models"},
    "mixture_size": {"choices": MODEL_SIZES, "help": "size of the gates and experts"},
    "calibrate": {
        "action": "store_true",
        "help": "calibrate the gates on a validation slice",
    },
    "fall_back_to_terms": {
        "action": "store_true",
        "help": "expect payment on the due date if no invoice has a known delay",
    },
    "model": {"help": "the saved payment-delay model to analyse"},
    "strict": {
        "action": "store_true",
        "help": "fail on invoices cleared before their date",
    },
    "stage": {"choices": STAGES, "help": "run only this stage"},
    "kind": {
        "choices": LINE_KINDS,
        "required": True,
        "help": "the kind of export to read",
    },
    "encoding": {"help": "character set of the report (default: windows-1252)"},
    "file_format": {
        "choices": ("csv", "parquet"),
        "help": "format to store in (default: csv)",
    },
    "feature_sets": {"choices": FEATURE_SETS, "nargs": "+", "help": "default: both"},
    "first_stage_dir": {"help": "output folder of the CRM-only forecast"},
    "model_dir": {
        "required": True,
        "help": "output folder of the job that fitted the model",
    },
    "single_models_dir": {"help": "output folder of compare-delay-models, to reuse"},
    "feature_set": {"choices": FEATURE_SETS, "help": "default: crm_erp"},
    "split": {
        "choices": (TRAIN, TEST),
        "help": "only the earlier orders, or the latest fifth",
    },
    "cross_fit_folds": {
        "type": int,
        "help": "cross-fit the CRM-only forecast in so many folds",
    },
    "refit_counts": {
        "action": argparse.BooleanOptionalAction,
        "help": "refit the count model on all orders (default: yes)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cashcycle", description="Order-to-cash jobs on Spark."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = commands.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        nargs = "+" if "input_dirs" in parameters else None
        command.add_argument(
            "--input", required=True, nargs=nargs, help="where the input lies"
        )
        command.add_argument("--output", required=True, help="folder to publish into")
        command.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        command.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
        for option in parameters:
            if option in _OPTIONS:
                flag = f"--{option.replace('_', '-')}"
                command.add_argument(
                    flag, default=argparse.SUPPRESS, **_OPTIONS[option]
                )
        if "pace" in parameters:
            command.add_argument(
                "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
            )
            command.add_argument(
                "--interval", help="keep running, such as every '5 minutes'"
            )
    return parser


def run_command(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the parsed command and return its exit code."""
    options = {name: value for name, value in vars(args).items() if name in _OPTIONS}
    for name in {"size", "mixture_size"} & set(options):
        options[name] = MODEL_SIZES[options[name]]
    if "interval" in args:
        options["pace"] = TriggerConfig(args.files_per_batch, args.interval)
    try:
        result = JOBS[args.job](spark, args.input, args.output, **options)
    except (
        MissingInputError,
        SchemaMismatchError,
        NegativeDelayError,
        NoPaymentsError,
    ) as error:
        print(f"cashcycle {args.job}: {error}", file=sys.stderr)
        return 1
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    else:
        print(result.location.path if result else "Nothing to publish.")
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    spark_conf = dict(setting.split("=", 1) for setting in args.conf)
    with build_session(args.master, spark_conf) as spark:
        return run_command(spark, args)
