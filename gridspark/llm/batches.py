"""Arrow and NumPy helpers for processing text in size-bounded batches."""

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Intermediate arrays take tens of bytes per character, so this keeps them close to the CPU cache size.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1024
# Fixed size added to each row, so that a run of empty texts still fills a batch.
ROW_OVERHEAD_BYTES = 64


def bounded_ranges(sizes: np.ndarray, max_size: int, max_rows: int) -> Iterator[slice]:
    """Yield consecutive row slices within both limits. An oversized row gets its own slice and is not split."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = max(start + 1, min(max_stop, start + max_rows))
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.Array]:
    for row_slice in bounded_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, max_rows
    ):
        yield texts[row_slice]


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded slices of sanitized texts. No text is split."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_text_slices(batch, max_bytes, max_rows))

    return arrow_udf(apply, return_type)(sanitize_text(text))


def release_memory() -> None:
    """Return unused memory to the OS. Spark reuses Python workers, which would otherwise stay at peak size."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def releasing(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Wrap a generator function to call ``release_memory`` once it is exhausted and its arrays are freed."""

    @wraps(task)
    def wrapper(*args):
        yield from task(*args)
        release_memory()

    return wrapper


def rebatch_by_size(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``max_bytes`` of ``column``, regardless of the input batch sizes."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy() + ROW_OVERHEAD_BYTES
        for row_slice in bounded_ranges(sizes, max_bytes // 16, len(batch)):
            buffer.append(batch[row_slice])
            if (buffered_bytes := buffered_bytes + sizes[row_slice].sum()) >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and the ``n + 1`` zero-based offsets of a string array without nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_on_whitespace(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace and return the dictionary-encoded words and the word count of each text."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    tokens = token_lists.flatten()
    counts = token_lists.value_lengths().to_numpy()
    # Only a blank text produces an empty token.
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    return (
        tokens.filter(non_empty).dictionary_encode(),
        counts * np.asarray(non_empty)[lengths_to_offsets(counts)[:-1]],
    )


def make_struct_array(**fields) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def make_list_array(values, lengths: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = lengths_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows in sorted columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.diff(starts, append=len(values))


def unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of a non-negative integer array and the inverse indices.

    If each index can be packed into the low bits below its value, a plain sort is several times faster than ``np.unique``.
    """
    index_bits = len(values).bit_length()
    if int(values.max(initial=0)) >> (63 - index_bits):
        return np.unique(values, return_inverse=True)
    sort_keys = values << index_bits
    sort_keys |= np.arange(len(values))
    sort_keys.sort()
    order = sort_keys & ((1 << index_bits) - 1)
    sort_keys >>= index_bits
    is_run_start = run_start_mask(sort_keys)
    inverse = np.empty_like(values)
    inverse[order] = np.cumsum(is_run_start)
    inverse -= 1
    return sort_keys.compress(is_run_start), inverse
