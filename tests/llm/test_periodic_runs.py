"""Tests for grammar compression and periodic run detection against direct word comparison."""

import hashlib
import random
from fractions import Fraction
from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cashcycle.llm import periodic_runs
from cashcycle.llm.grammar import Grammar
from cashcycle.llm.periodic_runs import (
    RunSearch,
    collapse_runs,
    find_periodic_runs,
    summarize_runs,
)
from tests.llm.support import documents, words
from tests.support import assert_same_records, make_df, get_physical_plan, records

REPEAT_SPECS = st.tuples(st.text("abc", min_size=1, max_size=5), st.integers(1, 9))
PERIODIC_TEXTS = st.lists(REPEAT_SPECS, max_size=6).map(
    lambda specs: "".join(w * n for w, n in specs)
)


def reference_runs(tokens, min_length=6, min_repeats=4):
    """Return (start, length, period) for each run by comparing tokens at every candidate period."""
    codes = np.unique(np.array(tokens, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(tokens) // min_repeats + 1):
        matches = codes[:-period] == codes[period:]
        boundaries = np.flatnonzero(
            np.diff(matches, prepend=False, append=False)
        ).tolist()
        for start, end in zip(boundaries[::2], boundaries[1::2]):
            if end + period - start >= max(min_length, min_repeats * period):
                periods.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_summary(doc_id, tokens):
    runs = reference_runs(tokens)
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = min(
        runs, key=lambda run: (-Fraction(*run[1:]), run[0], run[2]), default=[None] * 3
    )
    collapsed = b" ".join(word for i, word in enumerate(tokens) if i not in dropped)
    return {
        "doc_id": doc_id,
        "n_runs": len(runs),
        **dict(zip(["start", "length", "period"], top_run)),
        "exponent_milli": 1000 * top_run[1] // top_run[2] if runs else None,
        "runs_sha256": hashlib.sha256(
            b"".join(b"%d,%d,%d\n" % run for run in runs)
        ).hexdigest(),
        "collapsed_sha256": hashlib.sha256(collapsed).hexdigest(),
    }


def build_grammar(texts):
    doc_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    return Grammar.of(
        np.array([*map(ord, "".join(texts))], int), doc_indices, len(texts)
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(PERIODIC_TEXTS.filter(bool), min_size=1, max_size=3))
def test_longest_common_extension_matches_reference_in_both_directions(texts):
    queries = [
        (doc_index, *positions)
        for doc_index, text in enumerate(texts)
        for positions in product(range(len(text) + 1), repeat=2)
    ]
    forward_grammar = build_grammar(texts)
    for grammar, step in ((forward_grammar, 1), (forward_grammar.mirrored(), -1)):
        oriented = [text[::step] for text in texts]
        expected = [
            len(commonprefix([oriented[n][i:], oriented[n][j:]])) for n, i, j in queries
        ]
        assert list(grammar.common_extension(*np.array(queries).T)) == expected


def test_repetitive_text_produces_small_shallow_grammar():
    previous, text = "a", "ab"
    while len(text) < 100_000:
        previous, text = text, text + previous
    grammar = build_grammar([text, "z" * 100_000])
    assert list(grammar.length[grammar.roots]) == [len(text), 100_000]
    assert np.sum(grammar.length > 1) < 200 and grammar.height < 60


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.tuples(PERIODIC_TEXTS, st.integers(1, 5))),
    st.integers(2, 9),
    st.integers(2, 5),
)
def test_finds_all_nested_and_overlapping_runs(specs, min_length, min_repeats):
    texts = [text * n for text, n in specs]
    actual = RunSearch(min_length, min_repeats).in_block(
        pa.array(map(" ".join, texts), pa.string())
    )
    runs = [[tuple(run.values()) for run in row["runs"]] for row in actual.to_pylist()]
    assert runs == [
        reference_runs(list(text), min_length, min_repeats) for text in texts
    ]


def test_probe_batch_size_does_not_affect_results(monkeypatch):
    token_lists = [
        random.Random(seed).choices("ab", k=400) + ["a"] * 90 for seed in range(3)
    ]
    texts = pa.array([" ".join(tokens) for tokens in token_lists])
    expected = RunSearch().in_block(texts)
    monkeypatch.setattr(periodic_runs, "_PROBES_AT_ONCE", 50)
    assert RunSearch().in_block(texts) == expected


def test_edge_case_summaries_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "a a a a a",
        "x a\va\fa\ra\na  a y",
        "é é " * 6,
        "a b " * 6 + "c " * 6 + "A a A a A a A",
        " ".join(words(1, 3_000) + words(2, 1_500) * 4 + words(2, 700) + ["end"] * 9),
    ]
    rows = [*enumerate(texts), (6, texts[6]), (None, "z " * 7)]
    df = make_df(spark, "doc_id long, text string", rows)
    runs_df = find_periodic_runs(
        df.selectExpr("*", "1 AS Runs", "2 AS best", "3 AS found")
    )
    expected = [
        reference_summary(doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    assert_same_records(records(summarize_runs(runs_df)), expected)
    assert "Exchange" not in get_physical_plan(runs_df)


def test_collapses_runs_and_leaves_other_texts_unchanged(spark):
    texts = ["go\n" + "on and " * 60_000 + "stop", "no  loop\nhere ", None]
    result_df = collapse_runs(documents(spark, texts).selectExpr("*", "5 AS row"))
    assert sorted(result_df.collect()) == [
        (0, "go on and stop", 5),
        (1, texts[1], 5),
        (2, None, 5),
    ]


def test_empty_input_returns_empty_result(spark):
    assert summarize_runs(find_periodic_runs(documents(spark, []))).collect() == []
