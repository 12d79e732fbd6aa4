"""Tokenize blocks of texts with a public byte-level BPE, encoding each distinct word only once."""

import os
import re

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cashcycle.llm.blocks import (
    WordCache,
    split_at_offsets,
    flatten_to_bytes,
    lengths_to_offsets,
)

# Byte-level vocabulary symbols for a space and a line feed.
_SPACE, _NEWLINE = "Ġ", "Ċ"
_WORDS_PER_CALL = 256
# Character classes, inferred from the two bytes leading up to the end of a character.
_UNKNOWN, _VISIBLE, _LETTER = range(3)
_END_OF_CYRILLIC = 0x500


class BlockTokenizer:
    """Batch tokenizer whose output matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    BPE never merges across pre-tokenizer boundaries, so a text's token ids are the concatenated ids
    of its words. Most words repeat, and a cache lookup is much cheaper than re-encoding.
    """

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        _require_word_level_splitting(self._tokenizer)
        tokens = [
            self._tokenizer.id_to_token(i)
            for i in range(self._tokenizer.get_vocab_size())
        ]
        self._n_bytes = np.array([len(token) for token in tokens])
        self._is_stop = np.array(
            [token.rstrip("\"')").endswith(tuple(".!?")) for token in tokens]
        )
        self._starts_word = np.array([token.startswith(_SPACE) for token in tokens])
        self._ends_line = np.array([token.endswith(_NEWLINE) for token in tokens])
        self._endings = _character_endings()
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the per-text offsets, including the end offset."""
        data, text_offsets = flatten_to_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[self._certain_cuts(data)] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = split_at_offsets(data, word_offsets).dictionary_encode()
        ids = self._memo.values_of(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[first_word_indices]

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return token offsets after a line break or between terminal punctuation and a word."""
        prev_ids, next_ids = ids[:-1], ids[1:]
        is_end = (
            self._ends_line[prev_ids]
            | self._is_stop[prev_ids] & self._starts_word[next_ids]
        )
        return np.flatnonzero(is_end) + 1

    def _certain_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return the offsets where the byte-level pre-tokenizer splits regardless of context.

        It always splits before a space that follows non-whitespace, and between a letter and a
        period or comma.
        """
        next_bytes = data[2:]
        candidates = np.flatnonzero(
            (next_bytes == ord(" "))
            | (next_bytes == ord("."))
            | (next_bytes == ord(","))
        )
        min_class = np.where(next_bytes[candidates] == ord(" "), _VISIBLE, _LETTER)
        return (
            candidates[
                self._endings[data[candidates], data[candidates + 1]] >= min_class
            ]
            + 2
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, word_offsets = flatten_to_bytes(words)
        # The tokenizer is fastest on chunks of a few hundred words, which it splits itself.
        is_chunk_boundary = np.zeros(len(data) + 1, bool)
        is_chunk_boundary[word_offsets] = True
        is_chunk_boundary[self._certain_cuts(data)] = False
        is_chunk_boundary[word_offsets[::_WORDS_PER_CALL]] = True
        ids = []
        for chunk in (
            split_at_offsets(data, np.flatnonzero(is_chunk_boundary))
            .cast(pa.large_string())
            .to_pylist()
        ):
            ids += self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.min_scalar_type(len(self._n_bytes)))
        # Every byte belongs to exactly one token, so word byte offsets map to token offsets.
        offsets = np.searchsorted(lengths_to_offsets(self._n_bytes[ids]), word_offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _character_endings() -> np.ndarray:
    char_classes = np.full((256, 256), _UNKNOWN, np.uint8)
    for character in map(chr, range(_END_OF_CYRILLIC)):
        if not character.isspace():
            *lead, last = character.encode()
            char_classes[lead or slice(None), last] = (
                _LETTER if character.isalpha() else _VISIBLE
            )
    return char_classes


def _require_word_level_splitting(tokenizer: Tokenizer) -> None:
    pre_tokenizer = tokenizer.pre_tokenizer
    is_byte_level = isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    spans_words = any(
        token.lstrip or token.rstrip or re.search("[^!-~]|[.,]", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if (
        not is_byte_level
        or pre_tokenizer.add_prefix_space
        or tokenizer.normalizer
        or spans_words
    ):
        raise ValueError(
            "Packing needs a byte-level BPE tokenizer that leaves the text as it is."
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
