"""Vectorized CRC-32 over arrays of byte strings.

Strings of equal length are stacked as the rows of a byte matrix, so one table lookup per column updates
all of their checksums.
"""

import numpy as np
import pyarrow as pa

from gridspark.llm.batches import get_string_buffers, lengths_to_offsets, run_start_mask

POLYNOMIAL = np.uint32(0xEDB88320)
MAX_COLUMNS = 64


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * POLYNOMIAL
    return table


CRC_TABLE = _build_crc_table()


def crc32(values: pa.Array) -> np.ndarray:
    """Return the unsigned, zlib-compatible checksum of each string. ``values`` must not contain nulls.

    Each string is split into a short prefix and full chunks of ``MAX_COLUMNS`` bytes. This bounds the
    number of matrices by that width, regardless of how many distinct lengths there are.
    """
    data, offsets = get_string_buffers(values)
    chunk_counts, prefix_lengths = np.divmod(np.diff(offsets), MAX_COLUMNS)
    states = np.full(len(values), 0xFFFFFFFF, np.uint32)
    order = np.argsort(prefix_lengths.astype(np.uint8), stable=True)
    for rows in np.split(order, np.flatnonzero(run_start_mask(prefix_lengths[order])))[
        1:
    ]:
        states[rows] = _update_crc(
            states[rows],
            _gather_byte_matrix(data, offsets[rows], prefix_lengths[rows[0]]),
        )
    if len(long_rows := np.flatnonzero(chunk_counts)):
        states[long_rows] = _combine_chunk_crcs(
            states[long_rows],
            data,
            offsets[long_rows] + prefix_lengths[long_rows],
            chunk_counts[long_rows],
        )
    return ~states


def _gather_byte_matrix(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(data, length)[starts]


def _update_crc(states: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in matrix.T:
        states = CRC_TABLE[states.astype(np.uint8) ^ column] ^ (states >> 8)
    return states


def _combine_chunk_crcs(
    states: np.ndarray, data: np.ndarray, starts: np.ndarray, chunk_counts: np.ndarray
) -> np.ndarray:
    """Checksum all chunks from a zero state in one matrix, then use CRC linearity to fold them into the prefix states."""
    chunk_offsets = lengths_to_offsets(chunk_counts)
    chunk_starts = (
        np.repeat(starts - chunk_offsets[:-1] * MAX_COLUMNS, chunk_counts)
        + np.arange(chunk_offsets[-1]) * MAX_COLUMNS
    )
    chunk_crcs = _update_crc(
        np.zeros(chunk_offsets[-1], np.uint32),
        _gather_byte_matrix(data, chunk_starts, MAX_COLUMNS),
    )
    # Build lookup tables that advance each byte of a state over one all-zero chunk.
    shifts = np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    advance_tables = _update_crc(
        np.arange(256, dtype=np.uint32) << shifts, np.zeros((1, MAX_COLUMNS), np.uint8)
    )
    rows = np.arange(len(states))
    for chunk_index in range(chunk_counts.max()):
        rows = rows[chunk_counts[rows] > chunk_index]
        partial_states = np.take_along_axis(
            advance_tables, states[rows] >> shifts & 0xFF, axis=1
        )
        states[rows] = (
            np.bitwise_xor.reduce(partial_states)
            ^ chunk_crcs[chunk_offsets[rows] + chunk_index]
        )
    return states
