"""Tests for the helpers that run inside Spark tasks."""

import pyarrow as pa
import pyarrow.compute as pc

from cashcycle.llm import blocks
from cashcycle.llm.corpus import SPARK_DEFAULTS, with_spark_defaults
from cashcycle.session import clone_session
from tests.llm.support import documents


def test_blocks_are_independent_of_input_batch_size(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10)
    texts = ["abc", "", "defgh", "x" * 40, "i", "jk"]
    for batch_size in (1, 2, 6):
        batches = pa.table({"text": texts}).to_batches(batch_size)
        actual = [
            block["text"].to_pylist() for block in blocks.iter_text_blocks(batches)
        ]
        assert actual == [["abc", "", "defgh"], ["x" * 40], ["i", "jk"]]


def test_splits_words_on_ascii_whitespace_only():
    words = blocks.Words.split(pa.array([" a\tb\x0b\x0ca\r\n", "", "c d e\x1cf"]))
    assert words.distinct.take(words.codes).to_pylist() == [
        "a",
        "b",
        "a",
        "c d",
        "e\x1cf",
    ]
    assert words.per_text().tolist() == [3, 0, 2]


def test_word_cache_reuses_values_and_evicts_rare_words(monkeypatch):
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pc.binary_length(words)

    cache = blocks.WordCache(compute_lengths)
    assert cache.values_of(pa.array(["a", "bb"])).to_pylist() == [1, 2]
    assert cache.values_of(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
    monkeypatch.setattr(blocks, "MEMO_BYTES", 0)
    assert cache.values_of(pa.array(["bb", "a"])).to_pylist() == [2, 1]
    assert cache_misses == [b"a", b"bb", b"ccc", b"bb"]


def test_spark_defaults_preserve_caller_session_config(spark):
    overridden_key, default_key = SPARK_DEFAULTS
    session = clone_session(spark, {overridden_key: "4096"})
    original_conf = session.conf.getAll
    df = with_spark_defaults(documents(session, [None])).select(
        blocks.to_arrow_text("text")
    )
    assert df.collect() == [("",)] and session.conf.getAll == original_conf
    assert [df.sparkSession.conf.get(key) for key in SPARK_DEFAULTS] == [
        "4096",
        SPARK_DEFAULTS[default_key],
    ]
