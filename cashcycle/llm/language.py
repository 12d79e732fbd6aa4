"""Language identification using unigram models marginalised over segmentations.

All languages share the vocabulary of one public tokenizer, and each has its own piece
probabilities, fitted by expectation maximisation (EM). The forward algorithm computes a text's
likelihood under each language by summing over all segmentations, and Bayes' rule selects the
language.

Text is lowercased and split into space-prefixed words; ASCII digits, punctuation and whitespace
act only as separators. Pieces never cross word boundaries, so a text's probability is the product
of its word probabilities. Fitting therefore needs only corpus word counts, and each distinct word
is scored once.
"""

import base64
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct

from cashcycle.llm.blocks import (
    BlockFunction,
    WordCache,
    Words,
    split_at_offsets,
    flatten_to_bytes,
    to_arrow_text,
    map_texts,
    iter_text_blocks,
)
from cashcycle.llm.corpus import (
    assign_fold,
    read_corpus,
    with_spark_defaults,
    unwrap_rows,
    get_vocabulary_path,
    wrapped,
)
from cashcycle.llm.lattice import Vocabulary
from cashcycle.runtime import materialize

UNDETERMINED = "und"
# Fraction of each language's probability mass spread uniformly over all pieces, even unseen ones.
_SMOOTHING = 1e-3
_SEPARATORS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


def read_pieces(rank_file: str | Path) -> list[bytes]:
    """Read the vocabulary pieces from a tiktoken rank file."""
    lines = Path(rank_file).read_bytes().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


@dataclass(frozen=True)
class LanguageModel:
    """Piece log probabilities for each language. Model size is independent of corpus size."""

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the most likely language, ``lang_pred``, and its posterior, ``score``.

        Text is never truncated. The result is ``und`` with score 0 if the text is null or has no
        letters, or if the model has no languages. Ties go to the first language in code point
        order.
        """
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))
        return map_texts(text, self._start_scoring, "lang_pred STRING, score DOUBLE")

    def _start_scoring(self) -> BlockFunction:
        cache = WordCache(self._score_words)
        labels = pa.array([*self.languages, UNDETERMINED])

        def score(texts: pa.Array) -> pa.Array:
            words = _split_alphabetic_words(texts)
            per_word = cache.values_of(words.distinct).flatten().to_numpy()
            per_language = per_word.reshape(-1, len(self.languages)).T
            log_joint = np.array(
                [words.per_text(values[words.codes]) for values in per_language]
            )
            log_joint = log_joint + self.log_priors[:, None]
            posterior = 1 / np.exp(log_joint - log_joint.max(0)).sum(0)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predicted = labels.take(
                np.where(has_letter, log_joint.argmax(0), len(self.languages))
            )
            fields = [predicted, posterior * has_letter]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return score

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = self.vocabulary.log_likelihoods(
            _add_prefix_space(words), self.log_probabilities
        )
        return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(self.languages))


def fit_language_model(
    documents: DataFrame, pieces: Sequence[bytes] | None = None, iterations: int = 3
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row with a non-null ``lang``.

    ``pieces`` defaults to a public multilingual byte-level vocabulary. Each language's prior is its
    fraction of the rows, including duplicates. Languages with no words are excluded.
    """
    vocabulary = Vocabulary(
        pieces or read_pieces(get_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    )
    labelled = documents.filter(col("lang").isNotNull())
    word_counts = materialize(
        labelled.select("lang", to_arrow_text("text").alias("text"))
        .mapInArrow(_count_words, "lang STRING, word STRING, n BIGINT")
        .groupBy("lang", "word")
        .agg(F.sum("n").alias("n"))
    )
    languages_with_words = word_counts.select("lang").distinct()
    doc_counts = dict(
        labelled.groupBy("lang").count().join(languages_with_words, "lang").collect()
    )
    languages = sorted(doc_counts)
    log_priors = np.log(
        [doc_counts[language] / sum(doc_counts.values()) for language in languages]
    )

    log_probabilities = np.full(
        (vocabulary.size, len(languages)), -np.log(vocabulary.size)
    )
    for _ in range(iterations if languages else 0):
        counts = _expected_counts(word_counts, vocabulary, languages, log_probabilities)
        probabilities = counts / counts.sum(0)
        log_probabilities = np.log(
            (1 - _SMOOTHING) * probabilities + _SMOOTHING / vocabulary.size
        )
    return LanguageModel(vocabulary, languages, log_priors, log_probabilities)


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. ``languages`` defaults to all of the model's languages.
    Undetermined (``und``) texts are always dropped.
    """
    is_allowed = col("found.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    is_confident = (col("found.score") >= min_score) & (col("found.score") > 0)
    return unwrap_rows(
        wrapped(documents, found=model.predict("text")).filter(
            is_allowed & is_confident
        )
    )


def _split_alphabetic_words(texts: pa.Array) -> Words:
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    normalised = split_at_offsets(
        data.tobytes().translate(_SEPARATORS_TO_SPACES), offsets
    )
    return Words.split(normalised.view(pa.large_string()))


def _add_prefix_space(words: pa.Array) -> pa.Array:
    """Prefix each word with a space, the vocabulary's start-of-word marker."""
    data, offsets = flatten_to_bytes(words)
    return split_at_offsets(
        np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))
    )


def _group_by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    for language in batch["lang"].unique():
        yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        for language, rows in _group_by_language(block):
            words = _split_alphabetic_words(rows["text"])
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(words.distinct)),
                    "word": words.distinct.cast(pa.string()),
                    "n": np.bincount(words.codes),
                }
            )


def _expected_counts(
    word_counts: DataFrame,
    vocabulary: Vocabulary,
    languages: list[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Run the E-step over all words. The driver collects at most one row per piece and language."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(log_probabilities)
        for batch in batches:
            for language, rows in _group_by_language(batch):
                lang_idx = languages.index(language)
                counts[:, lang_idx] += vocabulary.expected_counts(
                    _add_prefix_space(rows["word"]),
                    rows["n"].to_numpy(),
                    log_probabilities[:, lang_idx].copy(),
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "n": counts.flat[flat_indices]})

    partial_counts = word_counts.sortWithinPartitions(
        "lang", octet_length("word")
    ).mapInArrow(compute_partial_counts, "cell BIGINT, n DOUBLE")
    aggregated = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros_like(log_probabilities)
    totals.flat[aggregated["cell"].to_numpy()] = aggregated["n"].to_numpy()
    return totals


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained on three quarters of them."""
    documents = with_spark_defaults(read_corpus(spark, data_dir))
    held_out = assign_fold("doc_id", 4) == 2
    prediction = fit_language_model(documents.filter(~held_out)).predict("text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.select("doc_id", "held_out", "found.*")
