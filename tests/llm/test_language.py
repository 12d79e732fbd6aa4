"""Tests for language identification.

The lattice is checked against brute-force enumeration and the model is evaluated on held-out text.
"""

import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cashcycle.llm import lattice
from cashcycle.llm.corpus import get_vocabulary_path
from cashcycle.llm.language import (
    document_languages,
    fit_language_model,
    filter_by_language,
    read_pieces,
)
from cashcycle.llm.lattice import BATCHED_BYTES, Vocabulary
from tests.llm.support import DOCUMENT_SCHEMA, collect_by_id, documents
from tests.support import evaluate_column_function, make_df, read_stored_rows

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbbb"]
WORDS = [b"a", b"abab", b"ababa", b"bbbbba", b"baabbab"]
ENGLISH = "the cat and the dog walk home"
RUSSIAN = "кошка и собака идут домой"


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [i, *rest]
        for i in prefix_ids
        for rest in enumerate_segmentations(word[len(PIECES[i]) :])
    ]


def reference_words(text):
    return [
        b" " + word for word in re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    ]


def reference_lattice(word, pieces, probs):
    """Return the word's probability and expected piece counts using forward-backward."""
    spans = [
        (start, end)
        for start in range(len(word))
        for end in range(start + 1, len(word) + 1)
    ]
    edges = [
        (start, end, probs[word[start:end]])
        for start, end in spans
        if word[start:end] in pieces
    ]
    forward = Counter({0: 1})
    backward = Counter({len(word): 1})
    expected_counts = Counter()
    for start, end, prob in edges:
        forward[end] += forward[start] * prob
    for start, end, prob in reversed(edges):
        backward[start] += prob * backward[end]
        expected_counts[word[start:end]] += (
            forward[start] * prob * backward[end] / forward[len(word)]
        )
    return forward[len(word)], expected_counts


def reference_fit(texts, pieces):
    word_counts = Counter(reference_words(" ".join(texts)))
    probs = defaultdict(lambda: 1 / len(pieces))
    for _ in range(3):
        expected_counts = Counter()
        for word, word_count in word_counts.items():
            for piece, piece_count in reference_lattice(word, pieces, probs)[1].items():
                expected_counts[piece] += word_count * piece_count
        probs = defaultdict(lambda: 0.001 / len(pieces))
        total = expected_counts.total()
        for piece, piece_count in expected_counts.items():
            probs[piece] += 0.999 * piece_count / total
    return probs


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, ENGLISH, "en"),
        (None, RUSSIAN, "ru"),
        (3, RUSSIAN * 9, None),
        (4, "12", "xx"),
    ]
    return fit_language_model(make_df(spark, DOCUMENT_SCHEMA, [*rows, (5, None, "yy")]))


def test_forward_backward_sums_over_all_segmentations():
    vocabulary = Vocabulary(PIECES)
    probs = np.random.default_rng(1).dirichlet(np.ones(vocabulary.size), 2).T
    counts = np.arange(1, len(WORDS) + 1)
    expected = np.zeros(vocabulary.size)
    actual = vocabulary.log_likelihoods(pa.array(WORDS), np.log(probs))
    for word, count, log_likelihood in zip(WORDS, counts, actual):
        paths = [(path, probs[path].prod(0)) for path in enumerate_segmentations(word)]
        total = sum(prob for _, prob in paths)
        assert log_likelihood == pytest.approx(np.log(total))
        for path, prob in paths:
            np.add.at(expected, path, count * prob[0] / total[0])
    log_probs = np.log(probs[:, 0])
    assert np.allclose(
        vocabulary.expected_counts(pa.array(WORDS), counts, log_probs), expected
    )


def test_long_words_include_all_segmentations(monkeypatch):
    vocabulary = Vocabulary(PIECES)
    probs = np.random.default_rng(2).uniform(0.2, 1, vocabulary.size)
    words = [b"ab" * 150, b"", bytes(random.Random(1).choices(b"ab", k=300)), b"aba"]
    actual = vocabulary.log_likelihoods(pa.array(words), np.log(probs)[:, None])
    for word, (log_likelihood,) in zip(words, actual):
        forward = [1.0]
        for end in range(1, len(word) + 1):
            suffix_ids = [
                i for i, piece in enumerate(PIECES) if word[:end].endswith(piece)
            ]
            forward.append(
                sum(forward[end - len(PIECES[i])] * probs[i] for i in suffix_ids)
            )
        assert log_likelihood == pytest.approx(math.log(forward[-1]))

    args = pa.array(words), np.array([1, 2, 3, 4]), np.log(probs)
    unbatched_counts = vocabulary.expected_counts(*args)
    monkeypatch.setattr(lattice, "BATCHED_BYTES", 1_000)
    assert np.allclose(unbatched_counts, vocabulary.expected_counts(*args))


def test_very_long_word_is_not_truncated():
    vocabulary = Vocabulary(PIECES)
    length = 50 * BATCHED_BYTES + 7
    uniform_log_probs = np.full((vocabulary.size, 1), -math.log(vocabulary.size))
    actual = vocabulary.log_likelihoods(pa.array([b"z" * length]), uniform_log_probs)
    assert actual[0, 0] == pytest.approx(length * uniform_log_probs[0, 0])


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = collect_by_id(document_languages(spark, medium_dir))
    input_rows = read_stored_rows(medium_dir, "documents")
    held_out = [
        row for row in input_rows if crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert len(predictions) == len(input_rows) and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean(
            [predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out]
        )
        > 0.97
    )


def test_predictions_match_reference_expectation_maximisation(spark, tmp_path):
    # The synthetic languages share their syllables so that few scores are near 0 or 1.
    rng = random.Random(4)
    syllables = ["ka", "to", "the", "ing", "Ré", "mu", "er"]
    weights, rows = {"aa": [5, 4, 3, 3, 2, 2, 1], "bb": [1, 2, 2, 3, 3, 4, 5]}, []
    for doc_id, lang in enumerate(rng.choices(list(weights), [2, 1], k=120)):
        results = [rng.choices(syllables, weights[lang], k=n) for n in (1, 2, 3)]
        rows.append(
            (doc_id, ", ".join(map("".join, results)), lang if doc_id % 9 else None)
        )
    rows += rows[:30]
    make_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(f"{tmp_path}/documents.parquet")

    pieces = set(read_pieces(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))) - {
        b""
    }
    train_rows = [row for row in rows if crc32(str(row[0]).encode()) % 4 != 2]
    train_texts = {
        lang: [text for _, text, label in train_rows if label == lang]
        for lang in weights
    }
    models = {lang: reference_fit(texts, pieces) for lang, texts in train_texts.items()}
    results = collect_by_id(document_languages(spark, str(tmp_path)))
    for doc_id, text, _ in rows:
        joint = {
            lang: len(train_texts[lang])
            * math.prod(
                reference_lattice(word, pieces, probs)[0]
                for word in reference_words(text)
            )
            for lang, probs in models.items()
        }
        assert results[doc_id].lang_pred == max(joint, key=joint.get)
        assert results[doc_id].score == pytest.approx(
            max(joint.values()) / sum(joint.values())
        )
    assert sum(row.score < 0.95 for row in results.values()) > 10


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    assert model.languages == ["en", "ru"]
    mostly_russian = f"{ENGLISH} " * 2_000 + f"{RUSSIAN} " * 20_000
    expected = dict.fromkeys([None, "", " 12 !? € ", "…"], "und")
    expected |= {"THE DOG!": "en", "Собака": "ru", mostly_russian: "ru"}
    predictions = evaluate_column_function(spark, model.predict, expected)
    assert {text: row.lang_pred for text, row in predictions.items()} == expected
    assert all(
        (row.score == 0) == (row.lang_pred == "und") for row in predictions.values()
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        make_df(spark, DOCUMENT_SCHEMA, [(1, "ab", "z"), (2, "ab", "y")]), PIECES
    )
    assert tuple(
        evaluate_column_function(spark, tied_model.predict, ["abab"])["abab"]
    ) == ("y", pytest.approx(0.5))
    assert filter_by_language(documents(spark, ["abab"]), tied_model).isEmpty()


def test_filter_by_language_returns_only_accepted_rows_unchanged(spark, model):
    input_rows = [(1, "the dog", 5, 6)] * 2 + [
        (None, "собака", 7, 8),
        (3, None),
        (4, "7"),
    ]
    df = make_df(spark, "doc_id long, text string, found int, row int", input_rows)
    assert list(map(tuple, filter_by_language(df, model).collect())) == input_rows[:3]
    assert (
        list(map(tuple, filter_by_language(df, model, languages=["ru"]).collect()))
        == input_rows[2:3]
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_df(spark, DOCUMENT_SCHEMA, []), PIECES)
    assert tuple(
        evaluate_column_function(spark, empty_model.predict, ["text"])["text"]
    ) == ("und", 0)
    assert filter_by_language(documents(spark, ["text"]), empty_model).isEmpty()
