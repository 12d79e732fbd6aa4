"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cashcycle.llm import near_dedup, tiles
from cashcycle.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from cashcycle.llm.shingles import sketch
from tests.llm.support import documents, words
from tests.support import make_df, read_stored_rows


def shingles(text, width):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def brute_force_dedup(texts, width):
    sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for a, b in combinations(sets, 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return sorted((i, len(sets[i]), min(groups[i]), i == min(groups[i])) for i in sets)


def generate_form_letters(seed, count, n_values=12):
    """Generate texts from a 200-word template whose 20 fields each take one of `n_values` values."""
    rng = random.Random(seed)
    template = list(enumerate(words(seed, 200)))
    return [
        " ".join(
            f"{word}{rng.randrange(n_values)}" if i % 10 == 5 else word
            for i, word in template
        )
        for _ in range(count)
    ]


def assert_matches_brute_force(spark, texts, width):
    result_df = find_near_duplicates(documents(spark, texts), SimilarityConfig(width))
    expected = brute_force_dedup(dict(enumerate(texts)), width)
    assert sorted(map(tuple, result_df.collect())) == expected
    return [component for _, _, component, _ in expected]


def test_query_matches_brute_force_groups(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_stored_rows(small_dir, "documents")
    }
    actual = near_dedup.near_duplicate_groups(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == brute_force_dedup(texts, 2)
    assert not all(row.kept for row in actual)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    base, long = words(1, 101), words(2, 60_000)
    chain = [words(3, 200)[start : start + 100] for start in range(0, 100, 10)]
    texts = [
        base,
        base[:81],
        words(4, 101),
        words(4, 80),
        long,
        long[:30_000] + words(5, 30_000),
    ]
    components = assert_matches_brute_force(
        spark, [" ".join(t) for t in texts + chain], 2
    )
    assert components == [0, 0, 2, 3, 4, 5] + [6] * 10


def test_finds_duplicates_that_do_not_match_bucket_representative(
    spark, nothing_is_small
):
    # With one LSH table of two MinHashes, the duplicates share their only bucket with a non-match.
    config = SimilarityConfig(shingle_words=1, n_halves=2, hashes_per_half=1)
    bases = [words(seed, 40) for seed in range(120)]
    texts = [" ".join(t) for base in bases for t in (base[:30], base, base + ["more"])]
    sketches = (
        documents(spark, texts).select(sketch("text", 1, 2, 1)["halves"]).collect()
    )
    rows = sorted(find_near_duplicates(documents(spark, texts), config).collect())
    triple_starts = range(0, len(texts), 3)
    collided = [
        n for n in triple_starts if sketches[n] == sketches[n + 1] == sketches[n + 2]
    ]
    assert len(collided) > 30
    assert all(
        [row.component_id for row in rows[n : n + 3]] == [n, n + 1, n + 1]
        for n in collided
    )


def test_skewed_groups_and_boilerplate_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts, confirm = [], near_dedup._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return confirm(pairs_df, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    rng = random.Random(1)
    boilerplate = words("shared", 100)
    original = words("hot", 100)
    texts = [boilerplate + words(n, rng.randint(1, 60)) for n in range(400)]
    texts += [
        original[: n % 100] + [f"edit{n}"] + original[n % 100 + 1 :] for n in range(400)
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(spark, [" ".join(text) for text in texts], 2)
    assert sum(pair_counts) < 20 * len(texts)


def test_form_letters_use_tiled_instead_of_pairwise_comparison(
    spark, nothing_is_small, monkeypatch
):
    pair_dfs = []
    tile_inputs = []
    confirm = near_dedup._confirmed
    tile_fn = tiles.tiled
    monkeypatch.setattr(
        near_dedup, "_confirmed", lambda *a: pair_dfs.append(a[0]) or confirm(*a)
    )
    monkeypatch.setattr(
        tiles, "tiled", lambda df: tile_inputs.append(df) or tile_fn(df)
    )
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 100_000)
    texts = generate_form_letters(1, 600) + generate_form_letters(2, 300, n_values=6)
    components = assert_matches_brute_force(spark, texts, 2)
    assert 600 < len(set(components)) < 800
    assert pair_dfs[0].count() < 100 * len(texts)
    assert sum(df.count() for df in pair_dfs[1:]) < len(texts)

    counts = (
        tile_fn(tile_inputs[0])
        .groupBy("family", "left_block", "right_block")
        .count()
        .collect()
    )
    assert len({tile.family for tile in counts}) == 2
    assert len(counts) > 6 and max(tile["count"] for tile in counts) < 500


def test_skips_block_comparisons_within_large_component(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_SHINGLES", 5_000)
    large_component = [(node, 0, 0, [*range(8), 100 + node]) for node in range(300)]
    singletons = [(300, 0, 300, [*range(7), 107]), (301, 0, 301, [*range(6), 108])]
    other_family = [(302, 1, 302, [*range(8), 100])]
    schema = "node long, family long, component long, shingles array<long>"
    members_df = make_df(spark, schema, large_component + singletons + other_family)
    assert tiles.tiled(members_df).filter("component = 0").count() == len(
        large_component
    )
    assert list(map(tuple, tiles.find_family_edges(members_df, 80).collect())) == [
        (300, 0)
    ]


@pytest.mark.parametrize("n_right", [0, 90])
def test_tile_overlaps_are_exact_for_frequent_and_rare_shingles(monkeypatch, n_right):
    monkeypatch.setattr(tiles, "_STEP_SIZE", 500)
    rng = random.Random(3)
    sets = [
        {int(rng.paretovariate(0.3)) % 3_000 for _ in range(n)}
        for n in range(120 + n_right)
    ]
    left, right = sets[:120], sets[120:]
    arrays = [pa.array(map(list, side), pa.list_(pa.int64())) for side in (left, right)]
    assert tiles.overlaps(*arrays).tolist() == [
        [len(a & b) for b in right] for a in left
    ]


def test_handles_edge_case_rows(spark, nothing_is_small):
    text = " ".join(words(1, 50))
    texts = [None, "", " \n", "one", "ONE ", "Éa", "éa", "a b c", "a\tb\nc", "a b"]
    texts += [text, text + " x"]
    assert assert_matches_brute_force(spark, texts, 5) == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        7,
        9,
        10,
        10,
    ]

    rows = [
        (2, text, 1, 2),
        (2, text, 1, 2),
        (None, text, 3, 4),
        (5, text + " x"),
        (9, text),
    ]
    df = make_df(spark, "doc_id long, text string, node int, kept int", rows)
    assert sorted(map(tuple, drop_near_duplicates(df).collect()), key=str) == rows[:3]


def test_rows_with_same_id_are_kept_or_dropped_together(spark):
    first, second, third = (" ".join(words(seed, 50)) for seed in range(3))
    rows = [(1, first), (1, second), (2, first + " x"), (2, third), (3, second + " x")]
    deduped_df = drop_near_duplicates(make_df(spark, "doc_id long, text string", rows))
    assert sorted(map(tuple, deduped_df.collect())) == sorted(rows[:2])


def test_empty_input_returns_empty_result(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_half_band_collision_rate_matches_miss_probability_model(spark):
    bases = [words(seed, 100) for seed in range(300)]
    texts = [" ".join(text) for base in bases for text in (base[:90], base[10:])]
    sketches = (
        documents(spark, texts).select(sketch("text", 1, 24, 4)["halves"]).collect()
    )
    half_bands = np.array([row[0] for row in sketches])
    n_matches = (half_bands[0::2] == half_bands[1::2]).sum(1)
    probability = 0.8**4
    assert n_matches.mean() == pytest.approx(24 * probability, rel=0.05)
    assert n_matches.var() == pytest.approx(
        24 * probability * (1 - probability), rel=0.25
    )
    assert SimilarityConfig().miss_probability(0.8) < 1e-4
