"""Vectorised word tokenisation and hashing that avoids allocating a string per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridspark.llm.batches import lengths_to_offsets

# Kana and CJK ideographs are written without spaces, so each character counts as a word.
UNSPACED_SCRIPT_RANGE = slice(0x3040, 0xA000)
HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    shifted = values >> 30
    values = values ^ shifted
    for factor, shift in (0xBF58476D1CE4E5B9, 27), (0x94D049BB133111EB, 31):
        values *= np.uint64(factor)
        values ^= np.right_shift(values, shift, out=shifted)
    return values


def code_points(texts: pa.Array) -> np.ndarray:
    """Concatenate the texts into one array of code points, with a line feed after each text."""
    return np.frombuffer(
        "\n".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )


def text_offsets(texts: pa.Array) -> np.ndarray:
    """Return the start offset of each text in ``code_points``, followed by the total length."""
    return lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)


def find(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the distinct ``keys``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(queries), value_set=pa.array(keys))
        .fill_null(-1)
        .to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """Alphanumeric token spans. ``start`` and ``end`` index into ``codes``; ``row`` is the source text's index."""

    codes: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prefix_sums: np.ndarray
    inverse_powers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, symbols: str = "") -> "Words":
        """Split the texts into words, preserving order. Each character in ``symbols`` is also a standalone word."""
        codes = code_points(texts)
        offsets = text_offsets(texts)
        alphabet = np.arange(codes.max(initial=0) + 1, dtype=np.uint32).view("U1")
        is_alnum = np.strings.isalnum(alphabet)
        is_standalone = np.isin(alphabet, np.array(list(symbols), "U1"))
        is_standalone[UNSPACED_SCRIPT_RANGE] |= is_alnum[UNSPACED_SCRIPT_RANGE]
        char_classes = np.where(is_standalone, 2, is_alnum).astype(np.int8)[codes]
        continues_word = (char_classes[1:] == 1) & (char_classes[:-1] == 1)
        start = np.flatnonzero((char_classes > 0) & ~np.append(False, continues_word))
        end = np.flatnonzero((char_classes > 0) & ~np.append(continues_word, False)) + 1
        row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, offsets)))

        prefix_sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            code_points(pc.utf8_lower(texts)) * powers(HASH_BASE, len(codes)),
            out=prefix_sums[1:],
        )
        return cls(
            codes,
            offsets,
            row,
            start,
            end,
            prefix_sums,
            powers(INVERSE_HASH_BASE, len(codes))[start],
        )

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each lowercased word, or of its first ``prefix`` characters."""
        end = self.end if prefix is None else np.minimum(self.end, self.start + prefix)
        polynomial_hashes = (
            self.prefix_sums[end] - self.prefix_sums[self.start]
        ) * self.inverse_powers
        return mix64(polynomial_hashes + np.uint64(prefix or 0))


def powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
