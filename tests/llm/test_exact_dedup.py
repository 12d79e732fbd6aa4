"""Tests for exact deduplication and its Bloom filter."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, explode, when

from cashcycle.llm.bloom import MAX_WORDS, BloomFilter
from cashcycle.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_exact_duplicates,
)
from cashcycle.sql import load_sql
from tests.llm.support import PYTHON_OPERATOR_PATTERN, documents
from tests.support import (
    assert_same_records,
    make_df,
    get_physical_plan,
    records,
    fetch_sql_records,
    read_stored_rows,
)

LONG_TEXT = "word " * 300_000
EDGE_CASE_SCHEMA = (
    "doc_id long, text string, digest int, hash int, row int, word int, `a.b` int"
)
EDGE_CASE_ROWS = [
    (1, "same", 1),
    (7, "same", 7, 2, 3, 4, 5),
    (3, "Same"),
    (4, "same "),
    (5, None),
    (6, ""),
    (8, LONG_TEXT),
    (9, LONG_TEXT + "x"),
    (10, "twice"),
    (10, "twice"),
    (None, "same"),
    (None, "nameless"),
    (None, "nameless"),
]


def test_duplicate_groups_match_reference_sql(spark, medium_dir):
    result_df = exact_duplicate_groups(spark, medium_dir)
    expected = fetch_sql_records(medium_dir, load_sql("exact_duplicate_groups"))
    assert_same_records(records(result_df), expected)
    assert not PYTHON_OPERATOR_PATTERN.search(get_physical_plan(result_df))


def test_duplicate_groups_match_grouping_by_full_text(spark, medium_dir):
    ids_by_text = defaultdict(list)
    for row in read_stored_rows(medium_dir, "documents"):
        ids_by_text[(row["text"] or "").encode()].append(row["doc_id"])
    expected = [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    actual = exact_duplicate_groups(spark, medium_dir).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("filter_words", [MAX_WORDS, 1], ids=["roomy", "saturated"])
def test_deduplicates_edge_case_rows_by_exact_bytes(
    spark, nothing_is_small, filter_words
):
    df = make_df(spark, EDGE_CASE_SCHEMA, EDGE_CASE_ROWS)
    actual = find_exact_duplicates(df, filter_words).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert {row[:4] for row in actual} == {
        *[(doc_id, 7, 3, doc_id == 7) for doc_id in (1, 7, None)],
        *[(doc_id, doc_id, 1, True) for doc_id in (3, 4, 8, 9)],
        *[(doc_id, 6, 2, doc_id == 6) for doc_id in (5, 6)],
        (10, 10, 2, True),
        (None, None, 2, True),
    }
    assert {row.text_sha256 for row in actual if row.keep_id == 6} == {
        hashlib.sha256().hexdigest()
    }

    deduplicated_df = drop_exact_duplicates(df, filter_words)
    assert deduplicated_df.columns == df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
    ]
    assert tuple(deduplicated_df.filter("doc_id = 7").first()) == EDGE_CASE_ROWS[1]


def test_empty_input_returns_empty_output(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )


def test_bloom_filter_flags_all_duplicates_without_shuffling_unique_rows(spark):
    key = when(col("id") % 3 == 0, -(col("id") % 100)).otherwise(col("id"))
    df = spark.range(30_000).withColumn("key", key)
    bloom_filter = BloomFilter.of_repeated_keys(df, "key", max_words=1024)
    candidates_df, unique_df = bloom_filter.split(df, "key")
    assert bloom_filter.pages.select(explode("words")).count() <= 1024
    assert candidates_df.filter("key <= 0").count() == 10_000
    assert unique_df.count() == 30_000 - candidates_df.count() > 19_800
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)
