"""Compare payment-delay models on the holdout set and select the final model."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from cashcycle.functions.blending import THREE_REGIME_BLEND, TWO_STAGE_BLEND
from cashcycle.operators.metrics import (
    is_best,
    regressor_sort_order,
    regression_metrics,
)
from cashcycle.operators.reshaping import stack
from cashcycle.sources.schemas import INVOICE_KEY
from cashcycle.sources.tables import SchemaMismatchError, read_validated

ACTUAL_DAYS = "actual_days_to_clear"
BASELINE = "baseline"
SINGLE = "single"
MIXTURE = "mixture"

# The final model's median absolute error may exceed the best single model's by this many days.
MEDIAN_TOLERANCE_DAYS = 1.0

# Control predictions, saved for comparison only and not eligible for selection.
_CONTROL_COLUMNS = ("pred_baseline", "pred_no_history")


def single_model_predictions(holdout: DataFrame) -> dict[str, Column]:
    """Map each single model's name to its ``pred_<model>`` column, excluding controls."""
    pred_columns = [
        name
        for name in holdout.columns
        if name.startswith("pred_") and name not in _CONTROL_COLUMNS
    ]
    return {name.removeprefix("pred_"): col(name) for name in pred_columns}


def read_holdout(
    spark: SparkSession, data_dir: str, *required_models: str
) -> DataFrame:
    """Read ``clearing_holdout``, checking for ``required_models`` and at least one single model."""
    holdout = read_validated(
        spark, data_dir, "clearing_holdout", [*INVOICE_KEY, ACTUAL_DAYS]
    )
    available = ", ".join(single_model_predictions(holdout))
    if not available:
        raise SchemaMismatchError(
            f"clearing_holdout in {data_dir} has no saved predictions."
        )
    if missing := [
        model for model in required_models if f"pred_{model}" not in holdout.columns
    ]:
        message = f"has no predictions of {', '.join(missing)}; its single models are {available}"
        raise SchemaMismatchError(f"clearing_holdout in {data_dir} {message}.")
    return holdout


def compare_candidates(
    holdout: DataFrame, candidates: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Return one row of metrics per model; ``candidates`` holds predictions by kind and name.

    A mixture can lower RMSE while increasing the typical error, so ``is_eligible`` requires a
    median absolute error at most :data:`MEDIAN_TOLERANCE_DAYS` above the best single model's.
    ``is_selected`` flags the best eligible model.
    """
    columns_by_model = {
        name: {"kind": lit(kind), "predicted": prediction}
        for kind, predictions in candidates.items()
        for name, prediction in predictions.items()
    }
    scored = stack(holdout, [ACTUAL_DAYS], "model", columns_by_model)
    metrics = regression_metrics(scored, ["model", "kind"], ACTUAL_DAYS, "predicted")

    kind = col("kind")
    median = col("median_ae")
    sort_order = regressor_sort_order()
    best_median = F.max(when(col("is_best_single"), median)).over(Window.partitionBy())
    is_eligible = (kind != BASELINE) & (median <= best_median + MEDIAN_TOLERANCE_DAYS)
    return (
        metrics.withColumn("is_best_single", is_best(sort_order, among=kind == SINGLE))
        .withColumn("is_eligible", is_eligible)
        .withColumn("is_selected", is_best(sort_order, among=col("is_eligible")))
    )


def clearing_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline, single models and tempered mixtures on the holdout and select one."""
    holdout = read_holdout(spark, data_dir, "baseline")
    candidates = {
        BASELINE: {"baseline": col("pred_baseline")},
        SINGLE: single_model_predictions(holdout),
        MIXTURE: TWO_STAGE_BLEND.candidates() | THREE_REGIME_BLEND.candidates(),
    }
    blended = THREE_REGIME_BLEND.with_candidates(
        TWO_STAGE_BLEND.with_candidates(holdout)
    )
    return compare_candidates(blended, candidates)
