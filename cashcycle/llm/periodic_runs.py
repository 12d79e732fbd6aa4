"""Detect consecutively repeated word sequences in a text and collapse each to one repetition.

A *run* is a maximal periodic span of words: no adjacent word continues its smallest period. In a
long enough run, many consecutive words equal the word one period later. For each period it is
therefore enough to probe a grid of positions whose stride grows with the period, so a text of n
words needs about n ln(n) / 3 probes. Each matching probe is extended in both directions with exact
longest common extension queries on the text's grammar.

Each text is processed within a single task, so no shuffle is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    format_string,
    get,
    reduce,
    sha2,
    size,
    transform,
    when,
)

from cashcycle.llm.blocks import (
    Words,
    expand_run_lengths,
    map_texts,
    lengths_to_offsets,
)
from cashcycle.llm.corpus import read_corpus, with_spark_defaults, unwrap_rows, wrapped
from cashcycle.llm.grammar import Grammar

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_PROBES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class RunSearch:
    """Finds runs of at least ``min_length`` words and ``min_turns`` full repetitions."""

    min_length: int = 6
    min_turns: int = 4

    def __post_init__(self):
        if self.min_turns < 2:
            raise ValueError(f"A run has at least two turns, not {self.min_turns}.")

    def in_block(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``runs`` and its ``collapsed`` form."""
        words = Words.split(texts)
        text_indices, starts, periods, lengths = self._runs(words).T
        runs = pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS)

        run_offsets = lengths_to_offsets(words.per_text())[text_indices] + starts
        n_words = len(words.codes)
        start_counts = np.bincount(run_offsets + periods, minlength=n_words + 1)
        end_counts = np.bincount(run_offsets + lengths, minlength=n_words + 1)
        keep_mask = np.cumsum(start_counts - end_counts)[:n_words] == 0
        retained_words = _group_into_lists(
            words.distinct.take(words.codes[keep_mask]),
            words.owners[keep_mask],
            len(texts),
        )
        collapsed = pc.binary_join(retained_words, pa.scalar(" ", words.distinct.type))
        columns = [_group_into_lists(runs, text_indices, len(texts)), collapsed]
        return pa.StructArray.from_arrays(columns, ["runs", "collapsed"])

    def _runs(self, words: Words) -> np.ndarray:
        """Return one (text index, start, period, length) row per run, in sorted order."""
        word_counts = words.per_text()
        span_batches = [np.zeros((0, 4), np.int64)]
        grammar = Grammar.of(words.codes, words.owners, words.n_texts)
        for text_indices, positions, periods in self._matching_probes(
            words.codes, word_counts
        ):
            reverse_positions = word_counts[text_indices] - positions
            left_lengths = grammar.mirrored().common_extension(
                text_indices, reverse_positions, reverse_positions - periods
            )
            lengths = (
                left_lengths
                + periods
                + grammar.common_extension(text_indices, positions, positions + periods)
            )
            spans = np.column_stack(
                [text_indices, positions - left_lengths, lengths, periods]
            )
            span_batches.append(
                np.unique(spans[lengths >= self._shortest(periods)], axis=0)
            )
        # A run is also detected at multiples of its period, which sort after the smallest period.
        spans = np.unique(np.concatenate(span_batches), axis=0)
        _, min_period_indices = np.unique(spans[:, :3], axis=0, return_index=True)
        return np.unique(spans[min_period_indices][:, [0, 1, 3, 2]], axis=0)

    def _matching_probes(
        self, codes: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, positions and periods of probes whose word recurs one period later."""
        text_indices, period_indices = expand_run_lengths(word_counts // self.min_turns)
        periods = period_indices + 1
        text_offsets = lengths_to_offsets(word_counts)[text_indices]
        strides = self._shortest(periods) - periods
        n_probes = (word_counts[text_indices] - periods) // strides
        batch_boundaries = (
            np.flatnonzero(np.diff(np.cumsum(n_probes) // _PROBES_AT_ONCE)) + 1
        )
        for grid_batch in np.split(np.arange(len(text_indices)), batch_boundaries):
            grid_indices, steps = expand_run_lengths(n_probes[grid_batch])
            grid_indices = grid_batch[grid_indices]
            positions = (steps + 1) * strides[grid_indices] - 1
            probe_offsets = text_offsets[grid_indices] + positions
            is_match = (
                codes[probe_offsets] == codes[probe_offsets + periods[grid_indices]]
            )
            yield text_indices[grid_indices[is_match]], positions[is_match], periods[
                grid_indices[is_match]
            ]

    def _shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_length, self.min_turns * periods)


def find_periodic_runs(
    documents: DataFrame, search: RunSearch = RunSearch()
) -> DataFrame:
    """Add each text's ``runs``, sorted by start and then period, and its ``collapsed`` form.

    A run has a zero-based ``start``, a ``length`` and a ``period``, all measured in words. Words are
    split on ASCII whitespace and compared byte for byte. The collapsed form drops every word that
    falls in a run after its first period, and joins the remaining words with single spaces.

    A null text is treated as empty and has no runs. Texts of any length are searched in full, using
    memory proportional to their size. Rows are processed independently, so duplicate rows are kept
    and ids are ignored. Existing columns with either name are overwritten, and empty input produces
    an empty result.
    """
    runs_df = wrapped(
        documents, found=map_texts("text", lambda: search.in_block, _RESULT_SCHEMA)
    )
    return unwrap_rows(
        runs_df, runs=col("found.runs"), collapsed=col("found.collapsed")
    )


def collapse_runs(documents: DataFrame, search: RunSearch = RunSearch()) -> DataFrame:
    """Replace each text that contains a run with its collapsed form. Other texts are unchanged."""
    runs_df = wrapped(
        documents, found=map_texts("text", lambda: search.in_block, _RESULT_SCHEMA)
    )
    collapsed = when(size("found.runs") > 0, col("found.collapsed"))
    return unwrap_rows(runs_df, text=coalesce(collapsed, "row.text"))


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Return the run count, most repetitive run and two digests per :func:`find_periodic_runs` row.

    The most repetitive run has the most repetitions, with ties going to the first. Its four columns
    are null if the text has no runs.
    """

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        has_more_repetitions = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return when(has_more_repetitions, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return format_string("%d,%d,%d\n", *[run[name] for name in _RUN_FIELDS])

    return runs_df.withColumn(
        "best", reduce("runs", get("runs", 0), pick_more_repetitive)
    ).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "best.*",
        expr("1000 * best.length div best.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def documents_without_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus with every run of four or more repetitions collapsed to one."""
    return collapse_runs(with_spark_defaults(read_corpus(spark, data_dir)))


def _group_into_lists(
    values: pa.Array, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices, minlength=n_texts)), values
    )
