"""Count the words and bigrams (adjacent word pairs) of a corpus in evenly sized shards.

There are three kinds of shard. A *block* holds a group of documents as one token sequence, a *word shard*
owns a range of word hashes, and *pair shards* are hash-partitioned by pair. A block sends each distinct
word and pair to its owning shard once, so even the most frequent keys cost one record per block. The owner
stores the requesting blocks in order, so it can later respond with values only, without the keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridspark.llm.batches import (
    unique_with_inverse,
    make_list_array,
    lengths_to_offsets,
    rebatch_by_size,
    split_on_whitespace,
    unique_with_counts,
)
from gridspark.llm.packing import pack
from gridspark.llm.parcels import Shard
from gridspark.llm.words import mix64

# rows: (length, training flag). tokens: indices into the block's vocabulary. vocabulary: (hash, training count).
BLOCK_SCHEMA = "ids array<long>, rows binary, tokens binary, vocabulary binary, n_tokens long, train_tokens long"
# hashes, counts: one entry per word, by descending frequency. word_askers: (requesting block, word index).
WORD_SHARD_SCHEMA = (
    "shard long, hashes binary, counts binary, word_askers binary, n_distinct long"
)
# members: (word ID, distinct successors, distinct predecessors). repeaters: word IDs in pairs seen more than once.
# repeats: (context index, word index, count), with indices into repeaters.
# pair_askers: (requesting block, pair encoded as in ``count_pairs``).
PAIR_SHARD_SCHEMA = "shard long, members binary, repeaters binary, repeats binary, pair_askers binary, n_distinct long"


def cut_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise rows of ``id``, ``text`` and ``trains`` into blocks with ``BLOCK_SCHEMA``.

    The empty string is the boundary token that ends each document and starts the next.
    """
    for docs in rebatch_by_size(batches, "text", block_bytes):
        words, doc_lengths = split_on_whitespace(pc.ascii_lower(docs["text"]))
        vocabulary = [
            *words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
            b"",
        ]
        hashes, hash_indices = np.unique(
            np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64),
            return_inverse=True,
        )
        tokens = hash_indices[
            np.insert(
                words.indices.to_numpy(),
                lengths_to_offsets(doc_lengths)[1:],
                len(vocabulary) - 1,
            )
        ]
        is_train = np.asarray(docs["trains"])
        counts = np.bincount(
            tokens[np.repeat(is_train, doc_lengths + 1)], minlength=len(hashes)
        )
        columns = {
            "ids": make_list_array(docs["id"], [len(docs)]),
            "rows": [pack(doc_lengths + 1, is_train)],
            "tokens": [pack(tokens)],
            "vocabulary": [pack(hashes.view(np.int64), counts)],
            "n_tokens": [len(tokens)],
            "train_tokens": [counts.sum()],
        }
        yield pa.record_batch(columns)


def owners(shards: int) -> dict[str, Callable[..., np.ndarray]]:
    """Return the partitioners for records keyed by a word hash, a pair of word IDs, or a single ID."""

    def partition_by_hash(hashes: np.ndarray, *_) -> np.ndarray:
        return ((hashes.view(np.uint64) >> 32) * shards >> 32).view(np.int64)

    def partition_by_pair(contexts: np.ndarray, words: np.ndarray, *_) -> np.ndarray:
        return (
            mix64(mix64(contexts.view(np.uint64)) + words.view(np.uint64)) % shards
        ).view(np.int64)

    def partition_by_id(ids: np.ndarray, *_) -> np.ndarray:
        return ids % shards

    return {
        "words": partition_by_hash,
        "pairs": partition_by_pair,
        "totals": partition_by_id,
    }


def list_words(block: Shard) -> np.ndarray:
    """Return the block's vocabulary. It is sorted by hash, so word shard responses arrive in the same order."""
    return block.read("vocabulary", 2)


def count_words(shard: Shard) -> dict:
    block_ids, hashes, counts = shard.received("words", 2)
    hashes, word_indices = np.unique(hashes, return_inverse=True)
    counts = sums(word_indices, counts, len(hashes))
    order = np.argsort(-counts, stable=True)
    return {
        "shard": [shard.number],
        "hashes": [pack(hashes[order])],
        "counts": [pack(counts[order])],
        "word_askers": [pack(block_ids, np.argsort(order)[word_indices])],
        "n_distinct": [np.count_nonzero(counts)],
    }


def name_words(shards: int, shard: Shard) -> list[np.ndarray]:
    """Assign word IDs that encode each word's location: shard ``id % shards``, index ``id // shards``."""
    block_ids, word_indices = shard.read("word_askers", 2)
    return [block_ids, word_indices * shards + shard.number]


def extract_pairs(block: Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context and word of each distinct pair in a block, and each token's pair index."""
    (tokens,) = block.read("tokens", 1)
    return _distinct_pairs(np.roll(tokens, 1), tokens)


def list_pairs(block: Shard) -> list[np.ndarray]:
    (*_, word_ids), (lengths, is_train) = block.received("ids_of_words", 2), block.read(
        "rows", 2
    )
    contexts, words, pair_indices = extract_pairs(block)
    counts = np.bincount(
        pair_indices[np.repeat(is_train > 0, lengths)], minlength=len(words)
    )
    return [word_ids[contexts], word_ids[words], counts]


def count_pairs(shard: Shard) -> dict:
    """Aggregate the pair counts received by a shard.

    A requested pair is encoded as 0 if unseen in training, 1 if seen once, or else 2 plus its index in ``repeats``.
    """
    block_ids, *pair_keys, counts = shard.received("pairs", 3)
    contexts, words, pair_indices = _distinct_pairs(*pair_keys)
    pair_counts = sums(pair_indices, counts, len(words))
    (context_ids, n_successors), (word_ids, n_predecessors) = (
        unique_with_counts(ids.compress(pair_counts)) for ids in (contexts, words)
    )
    member_ids, (context_indices, word_indices) = _factorize(context_ids, word_ids)
    is_repeated = pair_counts > 1
    repeated_ids, repeated_indices = _factorize(
        contexts[is_repeated], words[is_repeated]
    )
    return {
        "shard": [shard.number],
        "members": [
            pack(
                member_ids,
                sums(context_indices, n_successors, len(member_ids)),
                sums(word_indices, n_predecessors, len(member_ids)),
            )
        ],
        "repeaters": [pack(repeated_ids)],
        "repeats": [pack(*repeated_indices, pair_counts[is_repeated])],
        "pair_askers": [
            pack(
                block_ids,
                np.where(is_repeated, 1 + np.cumsum(is_repeated), pair_counts)[
                    pair_indices
                ],
            )
        ],
        "n_distinct": [np.count_nonzero(pair_counts)],
    }


def sums(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(groups, values, size).astype(np.int64)


def _factorize(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the sorted distinct values of both arrays, and each array's indices into them."""
    distinct, indices = unique_with_inverse(np.concatenate([contexts, words]))
    return distinct, np.split(indices, [len(contexts)])


def _distinct_pairs(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shift = int(words.max(initial=0)).bit_length()
    if int(contexts.max(initial=0)) >> (63 - shift):
        # With billions of words, two IDs overflow a single int64 key, so pack their dense indices instead.
        ids, indices = _factorize(contexts, words)
        context_indices, word_indices, pair_indices = _distinct_pairs(*indices)
        return ids[context_indices], ids[word_indices], pair_indices
    pair_keys, pair_indices = unique_with_inverse(contexts << shift | words)
    return pair_keys >> shift, pair_keys & ((1 << shift) - 1), pair_indices
