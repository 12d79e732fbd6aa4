"""Vectorized CRC-32 over arrays of byte strings.

Strings of equal length are stacked into a matrix, and their checksums are updated together one
column at a time. A long string would need one step per byte. Because the CRC is linear, it is
instead split into segments that are processed as separate rows and combined afterwards.
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cashcycle.llm.blocks import (
    expand_run_lengths,
    flatten_to_bytes,
    lengths_to_offsets,
)

# zlib's reversed CRC-32 polynomial, and the value used for the initial state and final XOR.
_POLYNOMIAL = np.uint32(0xEDB88320)
_ALL_ONES = np.uint32(0xFFFFFFFF)
_SEGMENT_BYTES = 128


def compute_crc32(strings: pa.Array) -> np.ndarray:
    """Return the unsigned CRC-32 of each string's bytes, or 0 for an empty string."""
    data, offsets = flatten_to_bytes(strings)
    n_segments, head_lengths = np.divmod(np.diff(offsets), _SEGMENT_BYTES)
    states = _update_states_by_length(data, offsets[:-1], head_lengths, _ALL_ONES)

    string_ids, segment_indices = expand_run_lengths(n_segments)
    starts = (offsets[:-1] + head_lengths)[
        string_ids
    ] + segment_indices * _SEGMENT_BYTES
    segment_crcs = _update_states_by_length(
        data, starts, np.full(len(starts), _SEGMENT_BYTES), np.uint32(0)
    )
    active_ids = np.flatnonzero(n_segments)
    segment_offsets = lengths_to_offsets(n_segments)
    for segment_index in range(n_segments.max(initial=0)):
        active_ids = active_ids[n_segments[active_ids] > segment_index]
        current_crcs = segment_crcs[segment_offsets[active_ids] + segment_index]
        states[active_ids] = _advance_zero_segment(states[active_ids]) ^ current_crcs
    return states ^ _ALL_ONES


def _update_states_by_length(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, initial_state: np.uint32
) -> np.ndarray:
    """Compute the CRC state of each slice of ``data``, batching slices of equal length."""
    states = np.full(len(starts), initial_state)
    for length in np.unique(lengths[lengths > 0]):
        indices = np.flatnonzero(lengths == length)
        matrix = sliding_window_view(data, length)[starts[indices]]
        states[indices] = _update_states(states[indices], matrix)
    return states


def _update_states(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in matrix.T:
        states = _BYTE_TABLE[states.astype(np.uint8) ^ column] ^ (states >> 8)
    return states


def _advance_zero_segment(states: np.ndarray) -> np.ndarray:
    """Advance CRC states over an all-zero segment by XORing one table lookup per state byte."""
    state_bytes = states.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.bitwise_xor.reduce(_SEGMENT_TABLE[np.arange(4), state_bytes], axis=1)


def _build_byte_table() -> np.ndarray:
    states = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        states = (states >> 1) ^ (states & 1) * _POLYNOMIAL
    return states


def _build_segment_table() -> np.ndarray:
    states = np.concatenate(
        [np.arange(256, dtype=np.uint32) << 8 * i for i in range(4)]
    )
    return _update_states(
        states, np.zeros((len(states), _SEGMENT_BYTES), np.uint8)
    ).reshape(4, 256)


_BYTE_TABLE = _build_byte_table()
_SEGMENT_TABLE = _build_segment_table()
