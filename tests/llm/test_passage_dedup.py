"""Tests for suffix sorting and passage deduplication against naive Python references."""

import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from cashcycle.llm.bwt import SortedSuffixes
from cashcycle.llm.fragments import Fragmenter, unpack_locations
from cashcycle.llm.passage_dedup import (
    drop_repeated_passages,
    find_repeated_passages,
    repeated_passages,
)
from tests.llm.support import documents, prose, words
from tests.support import assert_same_records, make_df, records, read_stored_rows


def reference_passage_dedup(rows, window=50):
    """Yield the document ID, removed spans and retained bytes for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    for doc_id, text in sorted(texts, key=lambda row: (row[0] is not None, row[0])):
        mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if first_seen.setdefault(text[pos : pos + window], doc_id) != doc_id:
                mask[pos : pos + window] = b"x" * window
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        retained = bytes(
            byte for byte, is_duplicate in zip(text, mask) if not is_duplicate
        )
        yield {"doc_id": doc_id, "spans": spans, "kept": retained}


def generate_overlapping_texts(seed, n_texts):
    """Yield texts made of random substrings of a shared source, joined by a per-text word."""
    rng = random.Random(seed)
    source = prose(seed, 12) + " señor 漢字" * 9 + "=" * 90
    for index in range(n_texts):
        starts = [rng.randrange(len(source)) for _ in range(rng.randrange(5))]
        yield words(index, 1)[0].join(
            source[pos : pos + rng.randrange(130)] for pos in starts
        )


@pytest.fixture(scope="module")
def storage(tmp_path_factory):
    return fs.SubTreeFileSystem(
        str(tmp_path_factory.mktemp("rounds")), fs.LocalFileSystem()
    )


def assert_matches_reference_suffix_order(strings, storage, chunk_entries):
    actual = SortedSuffixes.build(
        pa.array(strings, pa.binary()), storage, chunk_entries
    )
    expected = sorted(
        (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    )
    suffixes = [suffix for suffix, _, _ in expected]
    assert list(actual.transform) == [
        strings[n][i - 1] + 1 if i else 0 for _, n, i in expected
    ]
    assert list(actual.common) == [
        len(commonprefix(pair)) for pair in pairwise([b"", *suffixes])
    ]
    assert list(zip(*actual.locate())) == [
        (n, len(suffix)) for suffix, n, _ in expected
    ]
    assert storage.get_file_info(fs.FileSelector("")) == []


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab\x00é", max_size=12), max_size=8),
    st.sampled_from([3, 16, 1_000]),
)
def test_bwt_matches_naive_suffix_sort(storage, texts, chunk_entries):
    assert_matches_reference_suffix_order(
        [text.encode() for text in texts], storage, chunk_entries
    )


def test_supports_common_prefix_lengths_above_255(storage):
    assert_matches_reference_suffix_order(
        [b"ab" * 150, b"b" + b"ab" * 140 + b"c"], storage, 256
    )


@pytest.mark.parametrize("window", [16, 50, 51, 200])
def test_each_window_maps_to_one_fragment_with_content_defined_anchor(window):
    texts = [
        text.encode()
        for text in [*generate_overlapping_texts(1, 60), prose(1, 900), "a" * 300]
    ]
    doc_indices, locations, anchors = Fragmenter(window).cut(pa.array(texts))
    covered, anchor_by_window = [], {}
    for i, start, end, _, anchor in zip(
        doc_indices, *unpack_locations(pa.array(locations)), anchors
    ):
        for pos in range(start, end - window + 1):
            covered.append((i, pos))
            assert (
                anchor_by_window.setdefault(texts[i][pos : pos + window], anchor)
                == anchor
            )
    n_windows = [len(text) - window + 1 for text in texts]
    assert covered == [
        (i, pos) for i, count in enumerate(n_windows) for pos in range(count)
    ]


@pytest.mark.parametrize(
    ("window", "crowd_limit"), [(50, 10_000), (50, 4), (21, 10_000)]
)
def test_edge_case_rows_match_reference(spark, nothing_is_small, window, crowd_limit):
    passage = " ".join(words("p", 60))
    other = " ".join(words("o", 60))
    long = prose("long", 4_000)
    edge_cases = [
        None,
        "",
        "short",
        "short",
        passage + passage,
        f"<{passage[7 : 7 + window]}>",
        f"<{passage[7 : 6 + window]}>",
        passage[:window] + passage[200 : 200 + window],
        other[: window - 1],
        other[window - 1 : 2 * window - 2],
        other,
        "a" * 500,
        "a" * 70,
        long,
        f"{long[:100_000]}#{long[100_000:]}",
    ]
    rows = list(enumerate([*edge_cases, *generate_overlapping_texts(2, 300)]))
    rows += [rows[4], rows[7], (4, other[::-1] + long[:900])]
    rows += [(None, long[500:700]), (-3, long[:90])]
    df = make_df(spark, "doc_id long, text string", rows[::-1]).repartition(3)
    df = df.selectExpr("*", "1 AS Spans", "2 AS places", "3 AS row")
    result_df = find_repeated_passages(df, window, crowd_limit=crowd_limit)
    assert result_df.columns == ["doc_id", "text", "spans", "places", "row", "kept"]
    expected = list(reference_passage_dedup(rows, window))
    assert_same_records(records(result_df.select("doc_id", "spans", "kept")), expected)


def test_removal_preserves_multibyte_characters_and_other_columns(spark):
    passage = " ".join(words(0, 12))
    df = documents(spark, [f"é{passage}é", f"1ĩ{passage}è2", None, passage])
    cleaned_df = drop_repeated_passages(df.selectExpr("*", "7 AS kept"))
    assert sorted(cleaned_df.collect()) == [
        (0, f"é{passage}é", 7),
        (1, "1ĩè2", 7),
        (2, None, 7),
        (3, "", 7),
    ]


def test_empty_input_returns_empty_result(spark):
    assert drop_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_reference(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(small_dir, "documents")
    }
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": (n_bytes := len((texts[row["doc_id"]] or "").encode())),
            "n_removed": n_bytes - len(row["kept"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in reference_passage_dedup(texts.items())
    ]
    assert_same_records(records(repeated_passages(spark, small_dir)), expected)
