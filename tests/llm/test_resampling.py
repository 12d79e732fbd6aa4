"""Test importance resampling against pure Python, zlib and SQL reference implementations."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashcycle.llm.checksums import compute_crc32
from cashcycle.llm.resampling import (
    HashedNgrams,
    ImportanceModel,
    resample_documents,
    importance_sample,
    resample,
)
from cashcycle.sql import load_sql
from tests.llm.support import documents, prose, words
from tests.support import assert_same_records, make_df, records, fetch_sql_records


def reference_resample(rows, target_texts, max_words, n_buckets, sample_fraction):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_ngrams(text):
        tokens = tokenize(text)
        ngrams = [
            tokens[i : i + n]
            for n in range(1, max_words + 1)
            for i in range(len(tokens) - n + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    corpus_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    normalizer = Fraction(
        corpus_counts.total() + n_buckets, target_counts.total() + n_buckets
    )
    ratios = {
        bucket: normalizer * (target_counts[bucket] + 1) / (corpus_counts[bucket] + 1)
        for bucket in corpus_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    result, eligible = [], []
    for doc_id, text in rows:
        key = f"2024:{'' if doc_id is None else doc_id}"
        uniform = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(log_ratios[bucket] for bucket in hash_ngrams(text))
        score = weight + math.floor(-1000 * math.log(-math.log(uniform)))
        stats = {"n_features": len(hash_ngrams(text)), "weight": weight, "score": score}
        result.append({"doc_id": doc_id, **stats, "rank": None})
        eligible += result[-1:] * (len(tokenize(text)) >= 20)
    eligible.sort(
        key=lambda row: (-row["score"], row["doc_id"] is not None, row["doc_id"])
    )
    for rank, row in enumerate(
        eligible[: math.floor(sample_fraction * len(eligible))], 1
    ):
        row["rank"] = rank
    return result


@settings(deadline=None)
@given(st.lists(st.binary(max_size=400), max_size=20))
def test_crc32_matches_zlib(strings):
    assert list(compute_crc32(pa.array(strings, pa.binary()))) == [
        *map(zlib.crc32, strings)
    ]


def test_crc32_matches_zlib_for_multi_segment_strings():
    strings = [random.Random(n).randbytes(n) for n in (*range(120, 400), 300_001)]
    assert list(compute_crc32(pa.array(strings)[1:])) == [*map(zlib.crc32, strings[1:])]


@pytest.mark.parametrize(("max_words", "n_buckets"), [(1, 10_000), (3, 97)])
def test_resampling_matches_reference_on_edge_cases(spark, max_words, n_buckets):
    edge_cases = [
        None,
        "",
        " .,;_ ",
        "ÉTÉ Été été a-B_c\x00d 漢字 x 42",
        "y" * 70_000,
        prose(0, 30_000),
    ]
    rows = list(enumerate(edge_cases + [prose(seed, seed % 7) for seed in range(60)]))
    rows += [rows[-2], rows[-2], (None, prose(5, 9)), (-7, prose(6, 9))]
    target_texts = [prose(3, 40), None, "Été b c"]
    corpus_df = make_df(spark, "doc_id long, text string", rows)
    corpus_df = corpus_df.selectExpr("*", "1 AS weight", "'x' AS rank", "2 AS sums")
    model = ImportanceModel.fit(
        corpus_df, documents(spark, target_texts), HashedNgrams(max_words, n_buckets)
    )
    actual = records(resample_documents(corpus_df, model, Fraction(4, 5)))
    assert_same_records(
        actual,
        reference_resample(rows, target_texts, max_words, n_buckets, Fraction(4, 5)),
    )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    texts = ["word " * 20] * 3_000
    corpus_df = documents(spark, texts)
    actual = records(
        resample_documents(
            corpus_df, ImportanceModel.fit(corpus_df, corpus_df.limit(0))
        )
    )
    assert_same_records(
        actual,
        reference_resample(list(enumerate(texts)), [], 1, 10_000, Fraction(1, 10)),
    )
    assert len({row["score"] for row in actual if row["rank"]}) < 300


def test_resample_returns_target_topic_documents_unchanged(spark):
    def make_topic_text(topic, seed):
        return " ".join(random.Random(seed).choices(words(topic, 200), k=60))

    corpus_df = documents(
        spark, [make_topic_text(n % 10, n) for n in range(200)]
    ).selectExpr("*", "7 AS rank")
    sampled_df = resample(
        corpus_df,
        documents(spark, [make_topic_text(3, -n) for n in range(1_000, 1_020)]),
    )
    assert sorted(sampled_df.collect()) == sorted(
        corpus_df.filter("doc_id % 10 = 3").collect()
    )


def test_empty_input_returns_empty_sample(spark):
    assert resample(documents(spark, []), documents(spark, [])).isEmpty()


def test_importance_sample_matches_reference_sql(spark, medium_dir):
    expected = fetch_sql_records(medium_dir, load_sql("importance_sample"))
    assert_same_records(records(importance_sample(spark, medium_dir)), expected)
