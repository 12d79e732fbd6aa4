"""Per-group regression and classification metrics. Error is always prediction minus actual."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cashcycle.operators.joins import lookup_join
from cashcycle.operators.medians import aggregate_with_medians, is_middle_value
from cashcycle.operators.ranking import with_rank
from cashcycle.operators.reshaping import stack
from cashcycle.runtime import materialize


def unpivot_predictions(
    df: DataFrame,
    keep_cols: Sequence[str],
    predictions: Mapping[str, Column],
    output_col: str,
) -> DataFrame:
    """Unpivot to one row per input row and ``model``, with the prediction in ``output_col``."""
    cols_by_model = {model: {output_col: value} for model, value in predictions.items()}
    return stack(df, keep_cols, "model", cols_by_model)


def error_aggregates(error: Column, prefix: str = "") -> list[Column]:
    """Return prefixed aggregates for ``mae``, ``rmse``, ``bias`` and the ``squared_error`` sum."""
    squared_error = error * error
    return [
        avg(F.abs(error)).alias(f"{prefix}mae"),
        sqrt(avg(squared_error)).alias(f"{prefix}rmse"),
        avg(error).alias(f"{prefix}bias"),
        F.sum(squared_error).alias(f"{prefix}squared_error"),
    ]


def r_squared(error: Column, actual_col: str) -> Column:
    """Return an aggregate for R-squared; null if all actual values are equal."""
    unexplained_fraction = try_divide(avg(error * error), var_pop(actual_col))
    return when(F.min(actual_col) < F.max(actual_col), 1 - unexplained_fraction)


def share_of_rows(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows that satisfy the condition."""
    return try_divide(count_if(condition), count("*"))


def error_statistics(
    df: DataFrame,
    keys: Sequence[str],
    errors: Mapping[str, Column],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_rows`` per group, plus :func:`error_aggregates` and ``median_ae`` per prefix."""
    abs_errors = {
        f"{prefix}median_ae": F.abs(error) for prefix, error in errors.items()
    }
    error_aggs = [
        agg
        for prefix, error in errors.items()
        for agg in error_aggregates(error, prefix)
    ]
    return aggregate_with_medians(df, keys, abs_errors, [*error_aggs, *aggregates])


def with_shares(
    df: DataFrame, keys: Sequence[str], shares: Mapping[str, str]
) -> DataFrame:
    """Add each row's named shares of the column totals per ``keys``; null if a total is 0."""
    if not keys:
        return df.withColumns(
            {
                name: try_divide(column, df.agg(F.sum(column)).scalar())
                for name, column in shares.items()
            }
        )
    totals_df = df.groupBy(*keys).agg(
        *[F.sum(column).alias(name) for name, column in shares.items()]
    )
    share_cols = {name: try_divide(column, name) for name, column in shares.items()}
    return lookup_join(df, totals_df, keys).withColumns(share_cols)


def regression_metrics(
    df: DataFrame, keys: Sequence[str], actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute ``n_test``, ``mae``, ``median_ae``, ``rmse``, ``bias`` and ``r2`` per group."""
    error = col(predicted_col) - col(actual_col)
    metrics_df = error_statistics(
        df, keys, {"": error}, [r_squared(error, actual_col).alias("r2")]
    )
    return metrics_df.select(
        *keys, col("n_rows").alias("n_test"), "mae", "median_ae", "rmse", "bias", "r2"
    )


def regressor_sort_order() -> list[Column]:
    """Return the best-first sort order for regressors. Models without predictions sort last."""
    return [asc_nulls_last("rmse"), asc_nulls_last("mae"), col("model")]


def classifier_sort_order() -> list[Column]:
    """Return the best-first sort order for classifiers."""
    return [desc("weighted_f1"), desc("accuracy"), col("model")]


def is_best(
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    among: Column | None = None,
) -> Column:
    """Flag the top-ranked model of those that satisfy ``among``. Expects one row per model."""
    among = lit(True) if among is None else among
    return among & (
        row_number().over(Window.partitionBy(*partition_by).orderBy(~among, *order_by))
        == 1
    )


def class_scores(
    n_actual: Column, n_predicted: Column, n_correct: Column
) -> dict[str, Column]:
    """Compute precision, recall and F1 from one class's counts, treating 0 / 0 as 0."""
    scores = {
        "precision": try_divide(n_correct, n_predicted),
        "recall": try_divide(n_correct, n_actual),
        "f1": try_divide(n_correct * 2, n_actual + n_predicted),
    }
    return {name: coalesce(value, lit(0.0)) for name, value in scores.items()}


def per_class_metrics(
    df: DataFrame, keys: Sequence[str], actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute counts, precision, recall and F1 per group for each actual or predicted ``label``."""
    actual_label = col(actual_col)
    predicted_label = col(predicted_col)
    label = col("label")
    labels = explode(array_distinct(array(actual_label, predicted_label)))
    counts_df = (
        df.select(*keys, actual_col, predicted_col, labels.alias("label"))
        .groupBy(*keys, "label")
        .agg(
            count_if(actual_label == label).alias("n_actual"),
            count_if(predicted_label == label).alias("n_predicted"),
            count_if(actual_label == predicted_label).alias("n_correct"),
        )
    )
    scores = class_scores(col("n_actual"), col("n_predicted"), col("n_correct"))
    return counts_df.withColumns(
        {f"class_{name}": value for name, value in scores.items()}
    )


def overall_class_metrics(
    per_class_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up :func:`per_class_metrics` per group: (balanced) accuracy, macro and weighted F1."""
    n_actual = col("n_actual")
    return per_class_df.groupBy(*keys).agg(
        F.sum(n_actual).alias("n_test"),
        try_divide(F.sum("n_correct"), F.sum(n_actual)).alias("accuracy"),
        avg(when(n_actual > 0, col("class_recall"))).alias("balanced_accuracy"),
        avg("class_f1").alias("macro_f1"),
        try_divide(F.sum(col("class_f1") * n_actual), F.sum(n_actual)).alias(
            "weighted_f1"
        ),
        *aggregates,
    )


def classification_metrics(
    df: DataFrame, keys: Sequence[str], actual_col: str, predicted_col: str
) -> DataFrame:
    """Compute :func:`overall_class_metrics` directly from labelled rows."""
    return overall_class_metrics(
        per_class_metrics(df, keys, actual_col, predicted_col), keys
    )


def score_distribution(df: DataFrame, score_col: str, is_positive: Column) -> DataFrame:
    """Return one row per distinct score of a binary classifier, for computing exact metrics.

    The columns are ``score``, ``n_rows``, ``n_positive``, ``pairs_won`` (pairs in which these
    positives outrank a negative, with ties counting as half) and ``is_middle`` (flags the median).
    """
    counts_df = materialize(
        df.groupBy(col(score_col).alias("score")).agg(
            count("*").alias("n_rows"), count_if(is_positive).alias("n_positive")
        )
    )
    n_rows = col("n_rows")
    n_positive = col("n_positive")
    n_negative = n_rows - n_positive
    return with_rank(
        counts_df, [], ["score"], {"rows": n_rows, "negative": n_negative}
    ).select(
        "score",
        "n_rows",
        "n_positive",
        (n_positive * (col("running_negative") - n_negative / 2)).alias("pairs_won"),
        is_middle_value(n_rows, col("running_rows"), col("total_rows")).alias(
            "is_middle"
        ),
    )


def roc_auc() -> Column:
    """Aggregate :func:`score_distribution` into the exact ROC AUC; null if a class is absent."""
    n_positive = F.sum("n_positive").cast("double")
    return try_divide(F.sum("pairs_won"), n_positive * (F.sum("n_rows") - n_positive))
