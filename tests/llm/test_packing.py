"""Tests for sequence packing: exact token IDs, optimal splits and a lossless layout."""

from itertools import accumulate, combinations, groupby, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cashcycle.llm.corpus import get_vocabulary_path
from cashcycle.llm.packing import (
    Packing,
    find_min_cost_splits,
    pack_documents,
    packed_pieces,
    build_padded_sequences,
)
from cashcycle.llm.tokens import BlockTokenizer
from tests.llm.support import documents, prose
from tests.support import make_df, get_physical_plan, read_stored_rows

TOKENIZER_JSON = get_vocabulary_path("byte_bpe_50k.json").read_text(encoding="utf-8")
PLAIN = Tokenizer.from_str(TOKENIZER_JSON)
BY_WORD = BlockTokenizer(TOKENIZER_JSON)
FRAGMENTS = [*" \n\t\x1c\x85  　.,!'àéß×я1界😀\0", "  ", "'s", "the", "<|endoftext|>"]


def ids_of(text):
    return PLAIN.encode(text or "", add_special_tokens=False).ids + [0]


def in_order(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


def sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = []
    for _, group in groupby(pieces, lambda piece: piece.sequence_id):
        group = list(group)
        *offsets, length = accumulate((piece.length for piece in group), initial=0)
        assert [piece.offset for piece in group] == offsets
        lengths.append(length)
    return lengths


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids, offsets = BY_WORD.encode(pa.array(texts))
    assert [ids[a:b].tolist() + [0] for a, b in pairwise(offsets)] == list(
        map(ids_of, texts)
    )


def test_rejects_tokenizer_that_normalizes_text():
    with pytest.raises(ValueError, match="byte-level"):
        BlockTokenizer(
            get_vocabulary_path("word_bpe_49k.json").read_text(encoding="utf-8")
        )


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 12)), min_size=1, max_size=9)
)
def test_split_cost_matches_brute_force_minimum(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in steps)]))

    def compute_cost(splits):
        fits = all(b - a <= 10 for a, b in pairwise(splits))
        return (
            sum(10 - (b - a) + penalties[b] for a, b in pairwise(splits))
            if fits
            else np.inf
        )

    candidates = [
        c for n in range(len(positions)) for c in combinations(positions[1:-1], n)
    ]
    actual = find_min_cost_splits(positions, list(penalties.values()), window=10)
    assert (actual[0], actual[-1]) == (0, positions[-1])
    assert compute_cost(actual) == min(
        compute_cost([0, *c, positions[-1]]) for c in candidates
    )


def test_query_packs_each_token_once_with_little_padding(spark, small_dir):
    expected = {
        row["doc_id"]: ids_of(row["text"])
        for row in read_stored_rows(small_dir, "documents")
    }
    result_df = packed_pieces(spark, small_dir)
    pieces = in_order(result_df)
    n_packed = dict.fromkeys(expected, 0)
    for piece in pieces:
        ids = expected[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (n_packed[piece.doc_id], len(ids))
        n_packed[piece.doc_id] += piece.length
        assert piece.ids_crc32 == crc32(
            np.array(ids[piece.start : n_packed[piece.doc_id]], "<u4")
        )
    assert n_packed == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert [piece.doc_id for piece in pieces if piece.start == 0] == list(expected)
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 1024 and sum(lengths) > 0.97 * 1024 * len(lengths)
    assert "Exchange" not in get_physical_plan(result_df)


def test_splits_at_sentence_boundaries_and_prefers_whole_documents(spark):
    sentence = "The cat sat on the mat."
    texts = [" ".join([sentence] * count) for count in (3, 3, 12)]
    pieces = in_order(
        pack_documents(documents(spark, texts).coalesce(1), packing=Packing(32))
    )
    assert [piece.doc_id for piece in pieces] == [0, 1, 2, 2, 2]
    assert all(piece.start % len(ids_of(sentence)[:-1]) == 0 for piece in pieces)


def test_edge_case_rows_round_trip_in_order(spark):
    rows = [(3, None), (1, ""), (None, "no id"), (2, "x" * 5_000), (7, prose(1, 3_000))]
    rows += [(4, "again"), (4, "again")]
    df = make_df(
        spark, "doc_id long, text string, partition int, ids int, start int", rows
    )
    packed_df = pack_documents(df, packing=Packing(window=48))
    pieces = in_order(packed_df)
    token_ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert token_ids == [token for _, text in rows for token in ids_of(text)]
    assert [piece.doc_id for piece in pieces if piece.start == 0] == [
        row[0] for row in rows
    ]
    assert max(sequence_lengths(pieces)) <= 48

    sequences = sorted(build_padded_sequences(packed_df, window=48).collect())
    assert {len(sequence.ids) for sequence in sequences} == {48 * 4}
    unpadded = b"".join(
        sequence.ids[: 4 * sum(sequence.lengths)] for sequence in sequences
    )
    assert np.frombuffer(unpadded, "<u4").tolist() == token_ids


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
