"""Score document quality with regularised quadratic discriminant analysis (Friedman, 1989).

Good and poor documents are each modelled as a Gaussian over transformed text statistics. Each class
covariance is shrunk towards the pooled covariance and then towards a diagonal matrix, which keeps
it invertible even for a rare class or a constant feature. The score is the posterior probability of
the good class, computed from the difference between the two log densities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from cashcycle.llm.corpus import (
    assign_fold,
    read_corpus,
    with_spark_defaults,
    unwrap_rows,
    wrapped,
)
from cashcycle.llm.text_statistics import text_statistics
from cashcycle.operators.joins import lookup_join
from cashcycle.runtime import materialize

QUALITY_THRESHOLD = 0.3
_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian. ``whitener`` is the precomputed inverse Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_weight: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(factor.diagonal()).sum()
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self.whitener, features - self.mean)
        return self.log_weight - np.square(whitened).sum(1) / 2


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier with one Gaussian per label: 0 for poor and 1 for good."""

    classes: dict[int, Gaussian]

    def score(self, statistics: Column | str) -> Column:
        """Return the posterior probability of label 1.

        A model trained on a single label returns that label; one trained on no labels returns 0.5.
        """
        if len(self.classes) < 2:
            return lit(float(next(iter(self.classes), 0.5)))

        def posterior(vectors: pa.Array) -> pa.Array:
            features = _to_matrix(vectors)
            log_odds = self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        return arrow_udf(posterior, "DOUBLE")(statistics)


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the model on the ``statistics`` column, ignoring rows whose ``label`` is not 0 or 1.

    ``pooling`` is the weight of the pooled covariance in each class covariance. ``shrinkage`` is
    the weight then given to the overall feature variances. Rows are not deduplicated.
    """
    moments = _compute_class_moments(examples)
    if not moments:
        return QualityModel({})
    n, _, total_covariance = _summarize_moments(sum(moments.values()))
    class_stats = {label: _summarize_moments(sums) for label, sums in moments.items()}
    pooled = (
        sum(count * covariance for count, _, covariance in class_stats.values()) / n
    )
    diagonal = np.diag(np.maximum(total_covariance.diagonal(), _MIN_VARIANCE))
    classes = {}
    for label, (count, mean, covariance) in class_stats.items():
        blended = (1 - pooling) * covariance + pooling * pooled
        regularised = (1 - shrinkage) * blended + shrinkage * diagonal
        classes[label] = Gaussian.of(mean, regularised, count / n)
    return QualityModel(classes)


def with_quality_score(
    documents: DataFrame,
    model: QualityModel,
    statistics: Column | None = None,
    threshold: float = QUALITY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 when the score is at least ``threshold``.

    Unless precomputed ``statistics`` are passed, they are computed from the full, untruncated
    ``text``. Null text is scored as empty, and identical texts get identical scores. Existing
    columns with the same names are overwritten. Empty input returns an empty DataFrame.
    """
    statistics = text_statistics("text") if statistics is None else statistics
    predicted = (col("score") >= threshold).cast("int")
    scored = wrapped(documents, score=model.score(statistics))
    return unwrap_rows(scored, score=col("score"), predicted=predicted)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _compute_class_moments(examples: DataFrame) -> dict[int, np.ndarray]:
    """Sum the outer products of the feature vectors per label, prepending a 1 to each vector."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.insert(_to_matrix(batch["statistics"]), 0, 1, axis=1)
            labels = batch["label"].to_numpy()
            for label in np.unique(labels):
                class_features = features[labels == label]
                sums = np.einsum("ni,nj->ij", class_features, class_features).ravel()
                yield pa.record_batch(
                    {
                        "label": np.full(len(sums), label),
                        "cell": np.arange(len(sums)),
                        "sum": sums,
                    }
                )

    valid_examples = examples.filter(
        col("label").isin(0, 1) & col("statistics").isNotNull()
    )
    cells = (
        valid_examples.select(col("label").cast("long"), "statistics")
        .mapInArrow(compute_partial_sums, "label BIGINT, cell BIGINT, sum DOUBLE")
        .groupBy("label", "cell")
        .agg(F.sum("sum"))
        .collect()
    )
    sums = {}
    for label, _, value in sorted(cells):
        sums.setdefault(label, []).append(value)
    return {
        label: np.reshape(flat, (round(len(flat) ** 0.5), -1))
        for label, flat in sums.items()
    }


def _summarize_moments(moments: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the count, mean and covariance from a moment matrix."""
    count = moments[0, 0]
    mean = moments[0, 1:] / count
    return count, mean, moments[1:, 1:] / count - np.outer(mean, mean)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained on four of five folds."""
    documents = with_spark_defaults(read_corpus(spark, data_dir))
    labels = read_corpus(documents.sparkSession, data_dir, "labels")
    held_out = assign_fold("doc_id", 5) == 0
    features = materialize(
        documents.select("doc_id", text_statistics("text").alias("statistics"))
    )
    train_labels = labels.filter(~held_out).select(
        "doc_id", col("quality").alias("label")
    )
    model = fit_quality_model(lookup_join(features, train_labels, ["doc_id"], "inner"))
    scored = with_quality_score(features, model, col("statistics"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
