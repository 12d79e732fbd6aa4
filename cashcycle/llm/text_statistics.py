"""Compute surface statistics of full texts, transformed to be approximately Gaussian.

Counts and lengths are log-transformed. Proportions use the arcsine square root transform, which
stabilises their variance near 0 and 1.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from cashcycle.llm.blocks import Words, flatten_to_bytes, map_texts

STATISTICS = (
    "words",
    "word_length",
    "words_per_line",
    "short_words",
    "repeated_words",
    "doubled_words",
    "commonest_word",
    "repeated_word_pairs",
    "repeated_lines",
    "capitals",
    "digits",
    "sentence_stops",
    "symbols",
)
_CAPITAL, _DIGIT, _STOP, _SYMBOL, _ORDINARY = _CLASSES = range(5)
_SENTENCE_TERMINATORS = ".!?。！？"
_PROSE_PUNCTUATION = ",;:'\"()-–—‘’“”„«»¿¡、，"
_SHORT_WORD_LENGTH = 3
# Smoothing term added to each proportion's denominator to avoid extreme values on short texts.
_PSEUDO_COUNT = 10


def text_statistics(text: Column | str) -> Column:
    """Return the feature array in ``STATISTICS`` order, all zeros for null or empty text."""
    return map_texts(text, lambda: _compute_statistics, "ARRAY<DOUBLE>")


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words.split(texts)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    n_words = words.per_text()
    n_lines = lines.per_text()
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    bigram_starts = np.flatnonzero(words.owners[1:] == words.owners[:-1])
    first = words.codes[bigram_starts].astype(np.int64)
    second = words.codes[bigram_starts + 1]
    bigram_rows = words.owners[bigram_starts]
    repeated_words, max_word_repeats = _repeats(words.owners, words.codes, len(texts))
    repeated_bigrams, _ = _repeats(
        bigram_rows, first * len(words.distinct) + second, len(texts)
    )
    repeated_lines, _ = _repeats(lines.owners, lines.codes, len(texts))
    class_counts = _count_character_classes(texts)
    n_characters = class_counts.sum(1)

    features = {
        "words": np.log1p(n_words),
        "word_length": np.log1p(words.per_text(lengths) / np.maximum(n_words, 1)),
        "words_per_line": np.log1p(n_words / np.maximum(n_lines, 1)),
        "short_words": _arcsine_proportion(
            words.per_text(lengths <= _SHORT_WORD_LENGTH), n_words
        ),
        "repeated_words": _arcsine_proportion(repeated_words, n_words),
        "doubled_words": _arcsine_proportion(
            np.bincount(bigram_rows, first == second, len(texts)), n_words
        ),
        "commonest_word": _arcsine_proportion(max_word_repeats, n_words),
        "repeated_word_pairs": _arcsine_proportion(repeated_bigrams, n_words),
        "repeated_lines": _arcsine_proportion(repeated_lines, n_lines),
        "capitals": _arcsine_proportion(class_counts[:, _CAPITAL], n_characters),
        "digits": _arcsine_proportion(class_counts[:, _DIGIT], n_characters),
        "sentence_stops": _arcsine_proportion(class_counts[:, _STOP], n_characters),
        "symbols": _arcsine_proportion(class_counts[:, _SYMBOL], n_characters),
    }
    matrix = np.column_stack([features[name] for name in STATISTICS])
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTICS)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _arcsine_proportion(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    return np.arcsin(np.sqrt(count / (total + _PSEUDO_COUNT)))


def _repeats(
    text_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total and maximum per-item repeat counts, excluding first occurrences."""
    n_codes = int(codes.max(initial=0)) + 1
    keys, counts = np.unique(text_indices * n_codes + codes, return_counts=True)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, keys // n_codes, counts - 1)
    return np.bincount(keys // n_codes, counts - 1, n_texts), max_repeats


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return character counts as a matrix of shape ``(n_texts, n_classes)``."""
    joined = flatten_to_bytes(texts)[0].tobytes().decode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    class_lookup = np.bincount(code_points, minlength=1)
    present = np.flatnonzero(class_lookup)
    class_lookup[present] = [
        _classify_character(chr(code_point)) for code_point in present
    ]
    row_offsets = np.arange(len(texts)) * len(_CLASSES)
    cells = np.repeat(row_offsets, pc.utf8_length(texts).to_numpy())
    cells += class_lookup.astype(np.uint8)[code_points]
    return np.bincount(cells, minlength=len(texts) * len(_CLASSES)).reshape(
        -1, len(_CLASSES)
    )


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lu":
        return _CAPITAL
    if category[0] == "N":
        return _DIGIT
    if character in _SENTENCE_TERMINATORS:
        return _STOP
    is_prose = (
        category[0] in "LM" or character.isspace() or character in _PROSE_PUNCTUATION
    )
    return _ORDINARY if is_prose else _SYMBOL
