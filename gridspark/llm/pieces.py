"""SentencePiece encoding and decoding, with Viterbi computation shared across common word prefixes.

Each task splits a batch of texts into words, keeping the leading spaces as the word boundary marker. It
deduplicates and sorts the words, segments them in one trie traversal and maps the token ids back to each text.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, arrow_udf, make_valid_utf8, zeroifnull

from gridspark.llm.batches import (
    bounded_ranges,
    lengths_to_offsets,
    releasing,
    make_struct_array,
    iter_text_slices,
)
from gridspark.llm.frames import with_struct_fields
from gridspark.llm.lattice import Lattice

SPACE_MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
DECODE_BATCH_IDS = 1 << 20
TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """A model's pieces, with space markers replaced by spaces, and the surface bytes of each token id."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: tuple[int, ...]
    surfaces: tuple[bytes, ...]
    is_bpe: bool
    prefix: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the TOKENIZER_DIR directory."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        return cls.of(sentencepiece.SentencePieceProcessor(model_file=path))

    @classmethod
    def of(cls, model: sentencepiece.SentencePieceProcessor) -> "Vocabulary":
        """Build a vocabulary from a lossless model: byte fallback, no normalisation and no cross-word pieces."""
        byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
        special_token_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        ids = {
            model.id_to_piece(token_id).replace(SPACE_MARKER, " "): token_id
            for token_id in range(model.vocab_size())
            if not any(check(token_id) for check in special_token_checks)
        }
        probe = "Ａ  ﬁ\n"
        normalised = model.normalize(probe).replace(SPACE_MARKER, " ")
        has_cross_word_pieces = any(" " in piece.lstrip(" ") for piece in ids)
        if (
            not all(map(model.is_byte, byte_ids))
            or not normalised.endswith(probe)
            or has_cross_word_pieces
        ):
            raise ValueError(
                "The model needs byte fallback, no normalisation and no pieces across words."
            )
        surfaces = {token_id: piece.encode() for piece, token_id in ids.items()}
        surfaces |= {token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)}
        return cls(
            scores={
                piece: model.get_score(token_id) for piece, token_id in ids.items()
            },
            ids=ids,
            byte_ids=byte_ids,
            surfaces=tuple(
                surfaces.get(token_id, b"") for token_id in range(model.vocab_size())
            ),
            is_bpe=not _supports_nbest(model),
            prefix=normalised.removesuffix(probe),
        )

    def lattice(self) -> Lattice:
        return Lattice(self.scores, self.is_bpe)

    def spell(self, pieces: pa.ListArray) -> pa.ListArray:
        """Convert lists of pieces to lists of token ids, using byte fallback for out-of-vocabulary characters."""
        dict_encoded = pieces.values.dictionary_encode()
        ids_per_piece = [
            (
                [self.ids[piece]]
                if piece in self.ids
                else [self.byte_ids[byte] for byte in piece.encode()]
            )
            for piece in dict_encoded.dictionary.to_pylist()
        ]
        ids = pa.array(ids_per_piece, TOKEN_IDS_TYPE).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)


def _supports_nbest(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Check for n-best encoding, which only unigram models support. The library does not expose the model type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except (RuntimeError, ValueError):
        return False


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode the full text as token ids. Null stays null, and an empty text yields an empty array.

    The ids match SentencePiece's, with one exception that makes decoding lossless: a
    literal ``▁`` is encoded as bytes instead of being treated as a space. For unigram models,
    ties between paths are broken in favour of the longer final piece.
    """

    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = vocabulary.lattice()
        for batch in batches:
            yield from encode_batch(batch, vocabulary, lattice)

    return arrow_udf(encode_udf, "array<int>")(make_valid_utf8(text))


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text. A null array stays null.

    Null, special and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    surfaces = [*vocabulary.surfaces, b""]
    prefix = vocabulary.prefix

    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surface_lookup = pa.array(surfaces, pa.binary())
        for batch in batches:
            for rows in bounded_ranges(
                batch.value_lengths().fill_null(0).to_numpy(),
                DECODE_BATCH_IDS,
                len(batch),
            ):
                yield _decode_lists(batch[rows], surface_lookup, prefix)

    return arrow_udf(decode_udf, "string")(ids)


def tokenise(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns, without a shuffle.

    A null text gets null ids and a count of 0. Duplicate rows get the same ids, and empty input returns no rows.
    """
    return _with_token_count(docs.withColumn("token_ids", encode(text_col, vocabulary)))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Like ``tokenise``, but also add the text ``decoded`` from the ids. Both steps run in one Python worker."""

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = vocabulary.lattice()
        surfaces = pa.array([*vocabulary.surfaces, b""], pa.binary())
        for batch in batches:
            for ids in encode_batch(batch, vocabulary, lattice):
                yield make_struct_array(
                    token_ids=ids,
                    decoded=_decode_lists(ids, surfaces, vocabulary.prefix),
                )

    round_trip_udf = arrow_udf(
        encode_and_decode, "struct<token_ids: array<int>, decoded: string>"
    )
    return _with_token_count(
        with_struct_fields(docs, round_trip_udf(make_valid_utf8(text_col)))
    )


def _with_token_count(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "n_tokens", zeroifnull(array_size("token_ids")).cast("long")
    )


@releasing
def encode_batch(
    texts: pa.Array, vocabulary: Vocabulary, lattice: Lattice
) -> Iterator[pa.ListArray]:
    """Segment each distinct word in the batch once, then yield the token ids for each slice of texts."""
    text_slices = list(iter_text_slices(texts))
    splits = [
        _split_marked_words(text_slice.fill_null(""), vocabulary.prefix)
        for text_slice in text_slices
    ]
    words = (
        pa.chunked_array([words for words, _ in splits], pa.string())
        .dictionary_encode()
        .combine_chunks()
    )
    sort_order = pc.sort_indices(words.dictionary).to_numpy()
    chunks = iter_text_slices(
        words.dictionary.take(sort_order), max_rows=len(sort_order)
    )
    segmented = pa.concat_arrays(
        [
            pa.array([], TOKEN_IDS_TYPE),
            *(vocabulary.spell(lattice.segment(c)) for c in chunks),
        ]
    )
    segmented = segmented.take(np.argsort(sort_order))
    remaining = words.indices
    for text_slice, (slice_words, word_offsets) in zip(
        text_slices, splits, strict=True
    ):
        ids = segmented.take(remaining[: len(slice_words)])
        remaining = remaining[len(slice_words) :]
        yield pa.ListArray.from_arrays(
            ids.offsets.take(word_offsets), ids.values, mask=text_slice.is_null()
        )


def _split_marked_words(
    texts: pa.Array, prefix: str
) -> tuple[pa.StringArray, np.ndarray]:
    """Return all words, including their leading spaces, and the offset of each text's first word."""
    prefix_bytes = prefix.encode()
    prefixed_texts = [
        text and prefix_bytes + text
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    joined = b"".join(prefixed_texts)
    text_offsets = lengths_to_offsets([len(text) for text in prefixed_texts])
    is_space = np.frombuffer(joined, np.uint8) == ord(" ")
    is_word_start = np.zeros(len(joined) + 1, bool)
    is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
    is_word_start[text_offsets] = True
    word_starts = np.flatnonzero(is_word_start).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(joined)
    )
    return words, np.searchsorted(word_starts, text_offsets)


def _decode_lists(
    id_lists: pa.ListArray, surfaces: pa.BinaryArray, prefix: str
) -> pa.StringArray:
    empty_id = len(surfaces) - 1
    ids = id_lists.flatten().fill_null(empty_id).to_numpy()
    pieces = surfaces.take(np.where((ids >= 0) & (ids < empty_id), ids, empty_id))
    offsets = pa.array(
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()), pa.int32()
    )
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=id_lists.is_null()), b""
    ).to_pylist()
    texts = [
        None if data is None else data.decode(errors="replace").removeprefix(prefix)
        for data in joined
    ]
    return pa.array(texts, pa.string())
