"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

import corpus_pipeline
from cashcycle.llm.corpus import read_corpus
from cashcycle.runtime import materialize
from tests.llm.support import DOCUMENT_SCHEMA, prose
from tests.support import make_df


def test_each_stage_processes_previous_stage_output(spark):
    texts = [prose(seed, 30) for seed in range(40)]
    texts += [None, "12 34", texts[0], texts[1] + " One more sentence."]
    rows = [
        (n, text, "en", "big" if n % 4 else "small", 0) for n, text in enumerate(texts)
    ]
    df = make_df(spark, DOCUMENT_SCHEMA, rows)
    id_counts = {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == make_df(spark, DOCUMENT_SCHEMA, []).dtypes
        df = materialize(stage(spark, df, "unused"))
        doc_starts_df = df.filter("start = 0") if "start" in df.columns else df
        id_counts[name] = Counter(row.doc_id for row in doc_starts_df.collect())

    assert set(range(44)) - set(id_counts["language_id"]) == {40, 41}
    assert set(id_counts["language_id"] - id_counts["exact_dedup"]) == {0}
    assert set(id_counts["exact_dedup"] - id_counts["near_dedup"]) == {43}
    assert set(id_counts["source_mixing"]) == set(id_counts["near_dedup"])
    assert set(id_counts["source_mixing"].values()) == {1, 2}
    assert id_counts["packing"] == id_counts["source_mixing"]


def test_all_stages_handle_edge_case_rows_without_language_tags(spark, caplog):
    rows = [(n, prose(n, 9), None, None, None, "own", 1) for n in range(5)]
    rows += [rows[0], (5, prose(5, 6_000)), (6, None), (7, ""), (8, "12 34")]
    df = make_df(spark, f"{DOCUMENT_SCHEMA}, row string, found int", rows)
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, "unused"))
    assert {row.doc_id for row in df.select("doc_id").collect()} == set(range(6))
    assert "No text has a language tag" in caplog.text


def test_full_pipeline_upsamples_corpus_by_less_than_2x(spark, small_dir):
    pieces_df = corpus_pipeline.run(spark, small_dir)
    assert (
        1
        < pieces_df.filter("start = 0").count() / read_corpus(spark, small_dir).count()
        < 2
    )


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    make_df(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
