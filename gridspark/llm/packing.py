"""Serialise columns of 64-bit integers into a single compressed binary value.

A Spark row of three integers takes over twenty bytes in a shuffle, more than the word it represents.
Split into byte planes and compressed, the same integers take about a quarter of that.
"""

from collections.abc import Iterable

import numpy as np
import zstandard

from gridspark.llm.batches import lengths_to_offsets


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns into one payload, dropping each column's leading zero bytes."""
    planes = []
    for column in columns:
        values = np.ascontiguousarray(column, np.int64).view(np.uint64)
        byte_width = (int(values.max(initial=1)).bit_length() + 7) // 8
        planes.append(values.view(np.uint8).reshape(-1, 8).T[:byte_width])
    stacked = np.concatenate(
        planes, out=np.empty((sum(map(len, planes)), len(columns[0])), np.uint8)
    )
    return bytes([len(planes), *map(len, planes)]) + zstandard.compress(
        stacked.ravel(), level=1
    )


def packed_column_count(payload: bytes) -> int:
    return payload[0]


def unpack(
    payloads: Iterable[bytes], num_columns: int, by_first_number: bool = False
) -> np.ndarray:
    """Decompress and concatenate the payloads into a matrix with one row per packed column."""
    chunks = []
    for payload in payloads:
        header_size = 1 + packed_column_count(payload)
        plane_offsets = lengths_to_offsets(list(payload[1:header_size]))
        planes = np.frombuffer(zstandard.decompress(payload[header_size:]), np.uint8)
        chunks.append((plane_offsets.tolist(), planes.reshape(plane_offsets[-1], -1)))
    if by_first_number:
        chunks.sort(
            key=lambda chunk: int.from_bytes(
                chunk[1][: chunk[0][1], 0].tobytes(), "little"
            )
        )
    record_offsets = lengths_to_offsets(
        [planes.shape[1] for _, planes in chunks]
    ).tolist()
    matrix = np.zeros((num_columns, record_offsets[-1], 8), np.uint8)
    for start, end, (plane_offsets, planes) in zip(
        record_offsets, record_offsets[1:], chunks, strict=False
    ):
        for column, plane_start, plane_end in zip(
            matrix[:, start:end], plane_offsets[:-1], plane_offsets[1:], strict=True
        ):
            for byte_idx in range(plane_end - plane_start):
                column[:, byte_idx] = planes[plane_start + byte_idx]
    return matrix.view(np.int64)[:, :, 0]
