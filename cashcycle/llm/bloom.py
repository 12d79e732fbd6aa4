"""Bloom filters built with the DataFrame API, used to pre-filter rows before a shuffle.

Each key sets one bit in each half of a single 64-bit word, so a membership test takes one lookup.
A filter is stored as a table of pages of these words. It is sized by key count and capped at
``max_words``, which makes it safe to broadcast. An overloaded filter passes more false positives
to the downstream exact check, but never produces false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    bit_or,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from cashcycle.llm.corpus import unwrap_rows, wrapped
from cashcycle.runtime import materialize

# 128 MB. The false positive rate is 0.2% at one key per word, 2% at four and 16% at sixteen.
MAX_WORDS = 1 << 24
_PAGE_WORDS = 64
# Only non-zero counters are stored, so a sparse counting filter is cheap.
_COUNTING_WORDS_PER_ROW = 4


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    pages: DataFrame
    n_words: int

    @classmethod
    def of_keys(
        cls, df: DataFrame, key: Column | str, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter of all keys in ``df``. Scans the input twice."""
        n_words = min(df.agg(approx_count_distinct(key)).first()[0] + 1, max_words)
        return cls._of_cells(_cells(df, key, n_words), n_words)

    @classmethod
    def of_repeated_keys(
        cls, df: DataFrame, key: Column | str, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter of the keys that occur more than once.

        All keys go into a distributed counting Bloom filter sized to the input. Map-side
        aggregation limits a hot key to two shuffled counts per task. Counters of two or more are
        then folded into a bounded filter by repeatedly halving its size.
        """
        n_words = 1 << (_COUNTING_WORDS_PER_ROW * df.count()).bit_length()
        counters = _cells(df, key, n_words).groupBy("cell").count()
        repeated_cells = materialize(counters.filter(col("count") > 1).select("cell"))
        target_words = min(repeated_cells.count() + 1, max_words)
        while n_words > target_words:
            n_words //= 2
        return cls._of_cells(repeated_cells, n_words)

    @classmethod
    def _of_cells(cls, cells: DataFrame, n_words: int) -> BloomFilter:
        bits = bit_or(expr("shiftleft(1L, cell % 64)")).alias("bits")
        words = cells.groupBy((shiftright("cell", 6) % n_words).alias("word")).agg(bits)
        bits_by_offset = map_from_entries(
            collect_list(struct(col("word") % _PAGE_WORDS, "bits"))
        )
        page_words = transform(
            sequence(lit(0), lit(_PAGE_WORDS - 1)),
            lambda i: zeroifnull(bits_by_offset[i]),
        )
        pages = words.groupBy(_page_index(col("word")).alias("page")).agg(
            page_words.alias("words")
        )
        return cls(materialize(pages), n_words)

    def split(self, df: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without a shuffle."""
        word_index = _word_index(col("hash"), self.n_words)
        probed = wrapped(df, hash=xxhash64(key)).join(
            broadcast(self.pages), _page_index(word_index) == col("page"), "left"
        )
        bits = col("words")[(word_index % _PAGE_WORDS).cast("int")]
        low, high = (bit_get(bits, bit) for bit in _bit_positions(col("hash")))
        might_contain = (low + high).eqNullSafe(2)
        return unwrap_rows(probed.filter(might_contain)), unwrap_rows(
            probed.filter(~might_contain)
        )


def _cells(df: DataFrame, key: Column | str, n_words: int) -> DataFrame:
    """Return the bit positions that each row's key sets in a filter of ``n_words`` words."""
    key_hash = col("hash")
    cells = [
        64 * _word_index(key_hash, n_words) + bit for bit in _bit_positions(key_hash)
    ]
    hashes = df.select(xxhash64(key).alias("hash"))
    return hashes.select(explode(array(cells)).alias("cell"))


def _word_index(key_hash: Column, n_words: int) -> Column:
    return shiftrightunsigned(key_hash, 10) % n_words


def _page_index(word_index: Column) -> Column:
    return floor(word_index / _PAGE_WORDS)


def _bit_positions(key_hash: Column) -> tuple[Column, Column]:
    low = key_hash.bitwiseAND(31)
    high = 32 + shiftright(key_hash, 5).bitwiseAND(31)
    return low.cast("int"), high.cast("int")
