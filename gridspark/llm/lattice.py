"""Viterbi segmentation of a batch of words in a single depth-first traversal of their trie.

Sorting the words yields the trie nodes in depth-first order. Forward scores along the path from the
root are kept on a stack, so each shared prefix is computed only once.

For a unigram model, the best path maximizes the sum of piece scores. BPE scores are merge ranks, which
cannot be meaningfully summed. Instead, one piece may follow another only if running BPE on their
concatenation preserves the boundary between them. This leaves exactly one path, the BPE segmentation.
"""

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridspark.llm.batches import make_list_array
from gridspark.llm.words import code_points, text_offsets

LOG_ZERO = float("-inf")
# SentencePiece scores an out-of-vocabulary character this far below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0
MAX_REMEMBERED = 1_000_000


@dataclass(frozen=True)
class Trie:
    """A trie stored as each node's character and depth in depth-first order. ``ends`` holds each word's terminal node."""

    characters: str
    depths: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: pa.StringArray) -> "Trie":
        """Build a trie from words, which must be sorted, distinct and non-empty."""
        codes = code_points(words)
        offsets = text_offsets(words)
        lengths = np.diff(offsets) - 1
        prev_lengths = np.append(0, lengths[:-1])
        word_ids = np.repeat(np.arange(len(words)), lengths + 1)
        indices = np.arange(len(codes))
        positions = indices - offsets[word_ids]
        matches_prev = (positions < prev_lengths[word_ids]) & (
            codes == codes[indices - prev_lengths[word_ids] - 1]
        )
        prefix_lengths = np.minimum.reduceat(
            np.where(matches_prev, len(codes), positions), offsets[:-1]
        )
        is_new_node = (positions >= prefix_lengths[word_ids]) & (
            positions < lengths[word_ids]
        )
        characters = codes[is_new_node].tobytes().decode("utf-32-le")
        return cls(
            characters,
            positions[is_new_node] + 1,
            np.cumsum(lengths - prefix_lengths) - 1,
        )

    def paths(self, strides: np.ndarray) -> pa.ListArray:
        """Backtrack from each word's terminal node by each node's stride, returning the visited nodes in root-first order."""
        num_nodes = len(self.depths)
        depth_keys = np.sort(self.depths * num_nodes + np.arange(num_nodes))
        word_ids = np.arange(len(self.ends))
        node_ids = self.ends
        visited = []
        while len(node_ids):
            visited.append(word_ids * num_nodes + node_ids)
            ancestor_depths = self.depths[node_ids] - strides[node_ids]
            # A node's ancestor at a given depth is the last node of that depth preceding it in depth-first order.
            ancestors = (
                np.searchsorted(depth_keys, ancestor_depths * num_nodes + node_ids)[
                    ancestor_depths > 0
                ]
                - 1
            )
            word_ids = word_ids[ancestor_depths > 0]
            node_ids = depth_keys[ancestors] % num_nodes
        path_words, path_nodes = np.divmod(np.sort(np.concatenate(visited)), num_nodes)
        return make_list_array(path_nodes, np.bincount(path_words))


class MemoCache(dict):
    """A dict that memoizes a single-argument function. Cache hits avoid a Python function call."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        value = self[key] = self.function(key)
        return value


class Lattice:
    """A lazily built lattice of the pieces ending at each character and the allowed transitions between them.

    A state represents the longest suffix of the input so far that is a prefix of some piece. It holds the
    transitions for each next character and the pieces ending at the current position, longest first.
    """

    def __init__(self, scores: dict[str, float], is_bpe: bool):
        self.scores, self.is_bpe = scores, is_bpe
        self.beginnings = {
            piece[: end + 1] for piece in scores for end in range(len(piece))
        }
        self.unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self.merges = MemoCache(self._merges)
        self._forget()

    def segment(self, words: pa.StringArray) -> pa.ListArray:
        """Segment sorted, distinct words into pieces. An out-of-vocabulary character becomes its own piece."""
        if self.remembered > MAX_REMEMBERED:
            self._forget()
        trie = Trie.of(words)
        last_pieces = pa.array(self._forward(trie), pa.string())
        paths = trie.paths(pc.utf8_length(last_pieces).to_numpy())
        return pa.ListArray.from_arrays(paths.offsets, last_pieces.take(paths.values))

    def _forward(self, trie: Trie) -> list[str]:
        """Run the Viterbi forward pass and return the last piece of the best path to each node."""
        stack = [(self.states[""][0], 0.0, "")] * (trie.depths.max() + 1)
        last_pieces = []
        is_bpe = self.is_bpe
        for depth, character in zip(trie.depths.tolist(), trie.characters, strict=True):
            transitions, candidates = stack[depth - 1][0][character]
            best_score = LOG_ZERO
            for length, piece, score, may_follow in candidates:
                _, prev_score, prev_piece = stack[depth - length]
                if is_bpe:
                    if length == 1 or may_follow[prev_piece]:
                        best_score, best_piece = prev_score + score, piece
                        break
                elif prev_score + score > best_score:
                    best_score, best_piece = prev_score + score, piece
            stack[depth] = transitions, best_score, best_piece
            last_pieces.append(best_piece)
        return last_pieces

    def _forget(self) -> None:
        self.states, self.endings, self.remembered = (
            MemoCache(self._state),
            MemoCache(self._ending),
            0,
        )

    def _state(self, text: str) -> tuple[MemoCache, list[tuple]]:
        suffixes = (text[start:] for start in range(len(text)))
        return MemoCache(partial(self._move, text)), [
            self.endings[suffix] for suffix in suffixes if self._is_piece(suffix)
        ]

    def _move(self, text: str, character: str) -> tuple[MemoCache, list[tuple]]:
        self.remembered += 1
        while text and text + character not in self.beginnings:
            text = text[1:]
        return self.states[text + character]

    def _is_piece(self, text: str) -> bool:
        """Check whether ``text`` is a valid piece. For BPE, merging its characters must produce the piece itself."""
        return (
            len(text) == 1
            or text in self.scores
            and (not self.is_bpe or self.merges[text][-1][1] == text)
        )

    def _ending(self, piece: str) -> tuple[int, str, float, MemoCache]:
        score = self.scores.get(piece, self.unknown_score)
        return (
            len(piece),
            sys.intern(piece),
            score,
            MemoCache(partial(self._stays_apart, piece)),
        )

    def _merges(self, text: str) -> list[tuple[float, str, str]]:
        """Run BPE on ``text`` in isolation and return (next merge score, first symbol, last symbol) for each step."""
        symbols, steps = list(text), []
        while True:
            scores = [
                self.scores.get(left + right, LOG_ZERO)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=LOG_ZERO)
            steps.append((best_score, symbols[0], symbols[-1]))
            if best_score == LOG_ZERO:
                return steps
            merge_index = scores.index(best_score)
            symbols[merge_index] += symbols.pop(merge_index + 1)

    def _stays_apart(self, piece: str, prev_piece: str) -> bool:
        """Check that no BPE merge crosses the boundary between ``prev_piece`` and ``piece``. Ties go to the leftmost merge."""
        self.remembered += 1
        if not prev_piece:
            return True
        left_steps = iter(self.merges[prev_piece])
        right_steps = iter(self.merges[piece])
        (left_score, _, left_symbol), (right_score, right_symbol, _) = next(
            left_steps
        ), next(right_steps)
        while (
            boundary_score := self.scores.get(left_symbol + right_symbol, LOG_ZERO)
        ) <= left_score or boundary_score < right_score:
            if left_score < right_score:
                right_score, right_symbol, _ = next(right_steps)
            elif left_score == LOG_ZERO:
                return True
            else:
                left_score, _, left_symbol = next(left_steps)
        return False
