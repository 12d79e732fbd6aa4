"""Tests for resampling sources to target mixture weights."""

import re
from collections import Counter

import pytest

from cashcycle.llm import mixing
from tests.llm.support import DOCUMENT_SCHEMA, PYTHON_OPERATOR_PATTERN, collect_by_id
from tests.support import (
    evaluate_column_function,
    make_df,
    get_physical_plan,
    read_stored_rows,
)

SOURCE_SCHEMA = "source string, source_size long, weight double"
RATE_SCHEMA = "source string, source_size long, target double, rate double"


def reshared(sizes, weights, budget, max_rate):
    """Allocate the budget by weight, cap sources at `max_rate` and redistribute the excess."""
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        scale = remaining / sum(weights[source] for source in uncapped)
        capped = [s for s in uncapped if scale * weights[s] > max_rate * sizes[s]]
        if not capped:
            return targets | {source: scale * weights[source] for source in uncapped}
        targets |= {source: max_rate * sizes[source] for source in capped}
        remaining -= sum(targets[source] for source in capped)
    return targets


def test_query_meets_reference_targets(spark, medium_dir):
    docs_by_id = {
        row["doc_id"]: row for row in read_stored_rows(medium_dir, "documents")
    }
    result_df = mixing.source_mix(spark, medium_dir)
    actual = collect_by_id(result_df)
    sizes = Counter()
    sampled = Counter()
    variance = Counter()
    for doc_id, document in docs_by_id.items():
        row = actual[doc_id]
        assert row.size == len(re.findall(r"[^ \t-\r]+", document["text"]))
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[row.source] += row.size
        sampled[row.source] += row.taken
        variance[row.source] += row.size**2 / 4
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted(sizes))
    }
    targets = reshared(sizes, weights, 1.5, 2)
    assert {row.source: row.target for row in actual.values()} == pytest.approx(targets)
    assert all(abs(sampled[s] - targets[s]) <= 3 * variance[s] ** 0.5 for s in targets)
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(result_df))


def test_word_count_splits_on_ascii_whitespace_only(spark):
    counts = {None: 0, "": 0, " \t\x0b\n": 0, "a b c": 2, "w " * 200_000: 200_000}
    assert evaluate_column_function(spark, mixing.word_count, counts) == counts


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources_df = make_df(
        spark, SOURCE_SCHEMA, [(name, 1) for name in (None, "b", "é", "B", "")]
    )
    actual = collect_by_id(mixing.with_cyclic_weights(sources_df), "source")
    assert [actual[name].weight for name in ("", "B", "b", "é", None)] == [
        3,
        1,
        2,
        3,
        1,
    ]


@pytest.mark.parametrize(
    ("budget", "targets"),
    [(1.5, [20, 80, 125, 0]), (0.2, [10, 10, 10, 0]), (5, [20, 80, 200, 0])],
    ids=["reshared twice", "nobody full", "everybody full"],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, budget, targets):
    rows = [("a", 10, 1.0), ("b", 40, 1.0), ("c", 100, 1.0), ("empty", 0, 1.0)]
    rates_df = mixing.compute_sampling_rates(
        make_df(spark, SOURCE_SCHEMA, rows), budget
    )
    assert [row.target for row in sorted(rates_df.collect())] == pytest.approx(targets)


def test_copy_count_is_stochastically_rounded_sampling_rate(spark, nothing_is_small):
    rates = {"thin": 0.25, None: 1.5, "double": 2.0, "unlisted": 0}
    sources = list(rates)
    df = make_df(
        spark, DOCUMENT_SCHEMA, [(n, "x", None, sources[n % 4]) for n in range(8_000)]
    )
    rates_df = make_df(
        spark, RATE_SCHEMA, [(name, 1, 1.0, rates[name]) for name in sources[:3]]
    )
    copies = Counter(row.doc_id for row in mixing.mix_sources(df, rates_df).collect())
    for offset, rate in enumerate(rates.values()):
        source_copies = [copies[doc_id] for doc_id in range(offset, 8_000, 4)]
        assert int(rate) <= min(source_copies) and max(source_copies) < rate + 1
        assert sum(source_copies) / len(source_copies) == pytest.approx(rate, abs=0.04)
    rerun = mixing.mix_sources(df.repartition(3), rates_df).collect()
    other_seed = mixing.mix_sources(df, rates_df, seed=1).collect()
    assert (
        Counter(r.doc_id for r in rerun)
        == copies
        != Counter(r.doc_id for r in other_seed)
    )


def test_upsampling_preserves_edge_case_rows_and_conflicting_columns(spark):
    schema = "doc_id long, text string, source string, rate int, copies int, copy int, draw int"
    rows = [
        (None, None, None, 1, 2, 3, 4),
        (5, "", None, 5, 6, 7, 8),
        (5, "", None, 5, 6, 7, 8),
    ]
    mixed_df = mixing.mix_sources(
        make_df(spark, schema, rows), make_df(spark, RATE_SCHEMA, [(None, 0, 0, 2)])
    )
    assert Counter(map(tuple, mixed_df.collect())) == Counter(rows * 2)


def test_empty_input_returns_empty_result(spark):
    empty_df = make_df(spark, DOCUMENT_SCHEMA, [])
    sources_df = mixing.with_cyclic_weights(
        mixing.compute_source_sizes(empty_df, mixing.word_count("text"))
    )
    assert mixing.mix_sources(
        empty_df, mixing.compute_sampling_rates(sources_df)
    ).isEmpty()
