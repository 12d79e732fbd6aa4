"""Tests for the quality classifier: text statistics, class densities and held-out accuracy."""

import math
import re
import unicodedata
from collections import Counter
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from cashcycle.llm.quality import (
    document_quality,
    fit_quality_model,
    with_quality_score,
)
from cashcycle.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import collect_by_id, documents, prose
from tests.support import evaluate_column_function, make_df, read_stored_rows

EXAMPLE_SCHEMA = "statistics array<double>, label int"


def reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = re.findall(r"[^\n]+", text)
    bigrams, n = list(pairwise(words)), len(words)
    char_counts = Counter()
    for character, count in Counter(text).items():
        category = unicodedata.category(character)
        is_prose = category[0] in "LMN" or character.isspace()
        char_counts["capital"] += count * (category == "Lu")
        char_counts["digit"] += count * (category[0] == "N")
        char_counts["stop"] += count * (character in ".!?")
        char_counts["symbol"] += count * (
            not is_prose and character not in ".!?,;:'\"()-–—‘’“”„«»¿¡"
        )
    ratios = [
        (sum(len(word) <= 3 for word in words), n),
        (n - len(set(words)), n),
        (sum(first == second for first, second in bigrams), n),
        (max(Counter(words).values(), default=1) - 1, n),
        (len(bigrams) - len(set(bigrams)), n),
        (len(lines) - len(set(lines)), len(lines)),
        *[
            (char_counts[kind], len(text))
            for kind in ("capital", "digit", "stop", "symbol")
        ],
    ]
    sizes = [n, sum(map(len, words)) / max(n, 1), n / max(len(lines), 1)]
    return [
        *map(math.log1p, sizes),
        *[math.asin((a / (b + 10)) ** 0.5) for a, b in ratios],
    ]


def test_query_matches_reference_discriminant_analysis(spark, medium_dir):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(medium_dir, "documents")
    }
    features = {doc_id: reference_statistics(text) for doc_id, text in texts.items()}
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(medium_dir, "labels")
    }
    train_ids = [doc_id for doc_id in features if crc32(str(doc_id).encode()) % 5]
    classes = [
        np.array([features[i] for i in train_ids if labels.get(i) == y]) for y in (0, 1)
    ]
    x_train = np.vstack(classes)
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    pooled = np.average(covariances, 0, [len(samples) for samples in classes])
    log_probs = []
    for samples, covariance in zip(classes, covariances):
        reg_cov = 0.95 * (0.95 * covariance + 0.05 * pooled) + 0.05 * np.diag(
            x_train.var(0)
        )
        centered = np.array(list(features.values())) - samples.mean(0)
        mahalanobis = (centered * np.linalg.solve(reg_cov, centered.T).T).sum(1)
        log_probs.append(
            math.log(len(samples)) - (mahalanobis + np.linalg.slogdet(reg_cov)[1]) / 2
        )
    expected = dict(zip(features, np.exp(log_probs[1] - np.logaddexp(*log_probs))))
    actual = dict(
        document_quality(spark, medium_dir).select("doc_id", "score").collect()
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_class_mean_includes_duplicate_examples(spark):
    rows = [([0.0], 0), ([2.0], 0), ([4.0], 1), *[([8.0], 1)] * 3]
    assert fit_quality_model(make_df(spark, EXAMPLE_SCHEMA, rows)).classes[
        1
    ].mean == pytest.approx([7])


def test_text_statistics_match_hand_computed_values(spark):
    text = "Go go go 42!\nÉté %\nÉté %"
    actual = evaluate_column_function(spark, text_statistics, [text, "", None])
    ratios = {
        "short_words": 8 / 18,
        "repeated_words": 3 / 18,
        "doubled_words": 1 / 18,
        "commonest_word": 1 / 18,
        "repeated_word_pairs": 1 / 18,
        "repeated_lines": 1 / 13,
        "capitals": 3 / 34,
        "digits": 2 / 34,
        "sentence_stops": 1 / 34,
        "symbols": 2 / 34,
    }
    sizes = {"words": 8, "word_length": 17 / 8, "words_per_line": 8 / 3}
    expected = {name: math.asin(ratio**0.5) for name, ratio in ratios.items()}
    expected |= {name: math.log1p(size) for name, size in sizes.items()}
    assert dict(zip(STATISTICS, actual[text])) == pytest.approx(expected)
    assert actual[""] == actual[None] == [0] * len(STATISTICS)


def test_score_matches_regularized_gaussian_posterior(spark):
    rng = np.random.default_rng(3)
    classes = [rng.normal(0, 3, (40, 3)), rng.normal(1, 1, (120, 3)) @ np.tri(3)]
    rows = [
        (sample.tolist(), label)
        for label, samples in enumerate(classes)
        for sample in samples
    ]
    train_df = make_df(
        spark, EXAMPLE_SCHEMA, [*rows, ([9.0] * 3, None), ([9.0] * 3, 2), (None, 1)]
    )
    model = fit_quality_model(train_df, pooling=0.3, shrinkage=0.2)

    x_train = np.vstack(classes)
    covariances = [np.cov(samples.T, bias=True) for samples in classes]
    densities = []
    for samples, covariance in zip(classes, covariances):
        blended = 0.7 * covariance + 0.3 * (
            0.25 * covariances[0] + 0.75 * covariances[1]
        )
        reg_cov = 0.8 * blended + 0.2 * np.diag(x_train.var(0))
        centered = x_train - samples.mean(0)
        mahalanobis = (centered @ np.linalg.inv(reg_cov) * centered).sum(1)
        densities.append(
            len(samples) * np.exp(-mahalanobis / 2) / np.linalg.det(reg_cov) ** 0.5
        )
    scores = (
        make_df(spark, EXAMPLE_SCHEMA, rows).select(model.score("statistics")).collect()
    )
    assert [row[0] for row in scores] == pytest.approx(densities[1] / sum(densities))


def test_held_out_recall_is_high_for_both_classes(spark, medium_dir):
    actual = collect_by_id(document_quality(spark, medium_dir))
    assert len(actual) == len(read_stored_rows(medium_dir, "documents"))
    for doc_id, row in actual.items():
        assert row.held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = [
        row
        for row in read_stored_rows(medium_dir, "labels")
        if actual[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        predictions = [
            actual[row["doc_id"]].predicted for row in labels if row["quality"] == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_scores_edge_case_rows_on_full_text(spark):
    # Synthetic low-quality examples repeat a single uppercase word.
    train_rows = [(prose(n, 5 * n), 1) for n in range(1, 40)] + [
        ("BUY!! " * n, 0) for n in (9, 9, 900)
    ]
    train_df = make_df(spark, "text string, label int", train_rows)
    model = fit_quality_model(
        train_df.withColumn("statistics", text_statistics("text"))
    )
    good = prose(99, 60)
    rows = [
        (1, None),
        (2, ""),
        (None, good),
        (3, good),
        (3, good),
        (4, good + " BUY!!" * 200_000),
    ]
    schema = "doc_id long, text string, score int, row int"
    scored_df = with_quality_score(make_df(spark, schema, rows), model)
    assert scored_df.columns == ["doc_id", "text", "score", "row", "predicted"]
    actual = scored_df.collect()
    assert 0 <= actual[0].score == actual[1].score <= 1
    assert [row.predicted for row in actual[2:]] == [1, 1, 1, 0]
    assert with_quality_score(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([0], 0), ([1, 1], 1)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    model = fit_quality_model(
        make_df(spark, EXAMPLE_SCHEMA, [([1.0], label) for label in labels])
    )
    assert with_quality_score(documents(spark, ["text"]), model).first().score == score
